-- Each owned game's achievement list per account: unlocked, locked, unseen; then name, id.
SELECT la.user_id, ug.linked_account_id, ug.platform_game_id,
       row_number() OVER (PARTITION BY ug.linked_account_id, ug.platform_game_id
                          ORDER BY CASE WHEN ua.unlocked THEN 0 WHEN NOT ua.unlocked THEN 1 ELSE 2 END,
                                   a.name NULLS LAST, a.id)::INTEGER AS position,
       a.id AS achievement_id, a.name, ua.unlocked, ua.unlocked_at, a.rarity_pct, a.points, a.guide_url
FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
JOIN achievements a ON a.platform_game_id = ug.platform_game_id
LEFT JOIN user_achievements ua ON ua.linked_account_id = ug.linked_account_id AND ua.achievement_id = a.id
WHERE la.user_id IS NOT NULL
