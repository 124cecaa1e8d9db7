-- Library rows with art, visible hours and mastery tag.
SELECT la.user_id, ug.linked_account_id, ug.platform_game_id, g.platform, g.name,
       coalesce(nullif(g.sgdb_cover_url, ''), nullif(g.icon_url, '')) AS art,
       CASE WHEN g.hltb_main > 0 THEN g.hltb_main END AS hltb_main,
       CASE WHEN g.hltb_extra > 0 THEN g.hltb_extra END AS hltb_extra,
       CASE WHEN g.hltb_complete > 0 THEN g.hltb_complete END AS hltb_complete,
       ug.completion_pct,
       CASE WHEN round(ug.completion_pct, 0) >= 100 THEN 'Mastered'
            WHEN round(ug.completion_pct, 0) >= 80 THEN 'Finished' END AS tag
FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
JOIN platform_games g ON g.id = ug.platform_game_id
