-- Per user and platform, the 50 games with achievements with the most earned.
WITH r AS (
  SELECT la.user_id, g.platform, ug.platform_game_id, ug.linked_account_id,
         ug.earned_achievements AS earned, ug.total_achievements AS total, ug.completion_pct,
         row_number() OVER (PARTITION BY la.user_id, g.platform ORDER BY ug.earned_achievements DESC,
                            ug.platform_game_id, ug.linked_account_id) AS rank
  FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
  JOIN platform_games g ON g.id = ug.platform_game_id
  WHERE la.user_id IS NOT NULL AND ug.total_achievements > 0)
SELECT user_id, platform, rank::INTEGER AS rank, platform_game_id, linked_account_id, earned, total,
       completion_pct
FROM r WHERE rank <= 50
