-- Next unlock table: the latest staged state per (account, achievement) replaces the current row.
WITH s AS (
  SELECT st.account_id AS linked_account_id, a.id AS achievement_id, st.unlocked, st.unlocked_at,
         row_number() OVER (PARTITION BY st.account_id, a.id
                            ORDER BY st.fetched_at DESC, st.unlocked DESC, st.unlocked_at DESC NULLS LAST) AS r
  FROM stg_achievements st
  JOIN platform_games g ON g.platform = st.platform AND g.platform_app_id = st.platform_app_id
  JOIN achievements a ON a.platform_game_id = g.id AND a.platform_ach_id = st.platform_ach_id),
w AS (SELECT * FROM s WHERE r = 1)
SELECT ua.* FROM user_achievements ua
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.linked_account_id = ua.linked_account_id
                                    AND w.achievement_id = ua.achievement_id)
UNION ALL
SELECT linked_account_id, achievement_id, unlocked, unlocked_at FROM w
