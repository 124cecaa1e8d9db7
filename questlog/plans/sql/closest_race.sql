-- Gap between the top two owner rows of each shared game.
WITH vis AS (
  SELECT id FROM users WHERE coalesce(share_stats, false) OR id = (SELECT min(id) FROM users)),
o AS (
  SELECT ug.platform_game_id, g.name AS game_name, la.user_id, ug.linked_account_id,
         ug.completion_pct, ug.last_played_at
  FROM user_games ug
  JOIN linked_accounts la ON la.id = ug.linked_account_id
  JOIN vis ON vis.id = la.user_id
  JOIN platform_games g ON g.id = ug.platform_game_id),
q AS (SELECT platform_game_id, max(last_played_at) AS last_activity
      FROM o GROUP BY platform_game_id HAVING count(DISTINCT user_id) >= 2),
r AS (SELECT o.*, row_number() OVER (PARTITION BY o.platform_game_id
                     ORDER BY o.completion_pct DESC, o.user_id, o.linked_account_id) AS pos
      FROM o JOIN q USING (platform_game_id))
SELECT a.platform_game_id, a.game_name, (a.completion_pct - b.completion_pct)::DECIMAL(9,1) AS gap,
       CASE WHEN a.completion_pct > 0 THEN a.user_id END AS leader_user_id, q.last_activity
FROM r a JOIN r b ON a.platform_game_id = b.platform_game_id AND a.pos = 1 AND b.pos = 2
JOIN q ON q.platform_game_id = a.platform_game_id
