-- Next library: latest staged row per (account, game) wins; deletes remove the entry.
WITH s AS (
  SELECT sg.account_id AS linked_account_id, g.id AS platform_game_id, sg.*,
         row_number() OVER (PARTITION BY sg.account_id, g.id
                            ORDER BY sg.fetched_at DESC, sg.earned DESC, sg.is_delete DESC,
                                     sg.playtime_minutes DESC NULLS LAST, sg.total DESC,
                                     sg.last_played_at DESC NULLS LAST) AS r
  FROM stg_games sg JOIN platform_games g ON g.platform = sg.platform AND g.platform_app_id = sg.platform_app_id),
w AS (SELECT * FROM s WHERE r = 1)
SELECT ug.* FROM user_games ug
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.linked_account_id = ug.linked_account_id
                                    AND w.platform_game_id = ug.platform_game_id)
UNION ALL
SELECT linked_account_id, platform_game_id, playtime_minutes, earned, total,
       CASE WHEN total = 0 THEN 0 ELSE round_even(earned::DOUBLE / total * 100, 1) END::DECIMAL(9,1),
       last_played_at
FROM w WHERE NOT is_delete
