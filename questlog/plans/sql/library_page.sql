-- First page (20 rows) of every user's library, most recently played first.
WITH r AS (
  SELECT la.user_id, ug.linked_account_id, ug.platform_game_id, g.name, ug.completion_pct,
         row_number() OVER (PARTITION BY la.user_id ORDER BY ug.last_played_at DESC NULLS LAST,
                            ug.platform_game_id, ug.linked_account_id) AS position,
         count(*) OVER (PARTITION BY la.user_id) AS total_count
  FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
  JOIN platform_games g ON g.id = ug.platform_game_id
  WHERE la.user_id IS NOT NULL AND ug.total_achievements > 0)
SELECT user_id, position::INTEGER AS position, linked_account_id, platform_game_id, name,
       completion_pct, total_count::BIGINT AS total_count
FROM r WHERE position <= 20
