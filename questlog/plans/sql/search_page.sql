-- First page (24 rows) of every user's achievement search, rarest first.
WITH r AS (
  SELECT la.user_id, ug.linked_account_id, a.id AS achievement_id, a.rarity_pct, ua.unlocked,
         row_number() OVER (PARTITION BY la.user_id ORDER BY a.rarity_pct ASC NULLS LAST, a.id,
                            ug.linked_account_id) AS position,
         count(*) OVER (PARTITION BY la.user_id) AS total_count
  FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
  JOIN platform_games g ON g.id = ug.platform_game_id
  JOIN achievements a ON a.platform_game_id = ug.platform_game_id
  LEFT JOIN user_achievements ua ON ua.linked_account_id = ug.linked_account_id AND ua.achievement_id = a.id
  WHERE la.user_id IS NOT NULL)
SELECT user_id, position::INTEGER AS position, linked_account_id, achievement_id, rarity_pct, unlocked,
       total_count::BIGINT AS total_count
FROM r WHERE position <= 24
