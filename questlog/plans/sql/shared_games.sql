-- Owner rows of games with two or more distinct visible owners.
WITH vis AS (
  SELECT id FROM users WHERE coalesce(share_stats, false) OR id = (SELECT min(id) FROM users)),
o AS (
  SELECT ug.platform_game_id, g.name AS game_name, g.platform, la.user_id,
         ug.linked_account_id, ug.earned_achievements AS earned,
         ug.total_achievements AS total, ug.completion_pct, ug.last_played_at
  FROM user_games ug
  JOIN linked_accounts la ON la.id = ug.linked_account_id
  JOIN vis ON vis.id = la.user_id
  JOIN platform_games g ON g.id = ug.platform_game_id),
q AS (SELECT platform_game_id, count(DISTINCT user_id) AS owners, max(last_played_at) AS last_activity
      FROM o GROUP BY platform_game_id HAVING count(DISTINCT user_id) >= 2)
SELECT o.*, q.last_activity, q.owners::BIGINT AS owners,
       row_number() OVER (PARTITION BY o.platform_game_id
                          ORDER BY o.completion_pct DESC, o.user_id, o.linked_account_id)::INTEGER
         AS player_order
FROM o JOIN q USING (platform_game_id)
