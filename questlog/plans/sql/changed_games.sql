-- Staged library keys whose achievement detail must be fetched.
WITH l AS (
  SELECT account_id, platform, platform_app_id, earned, total,
         row_number() OVER (PARTITION BY account_id, platform, platform_app_id
                            ORDER BY fetched_at DESC, earned DESC, total DESC) AS r
  FROM stg_games WHERE NOT is_delete),
k AS (
  SELECT l.*, g.id AS gid,
         coalesce((SELECT count(*) FROM achievements a WHERE a.platform_game_id = g.id), 0) AS stored,
         (SELECT ug.earned_achievements FROM user_games ug
          WHERE ug.linked_account_id = l.account_id AND ug.platform_game_id = g.id) AS cached_earned
  FROM l LEFT JOIN platform_games g ON g.platform = l.platform AND g.platform_app_id = l.platform_app_id
  WHERE l.r = 1)
SELECT account_id, platform, platform_app_id, earned, total, stored::BIGINT AS stored
FROM k
WHERE NOT coalesce(
  (cached_earned IS NOT NULL AND stored > 0 AND earned = cached_earned AND (
     platform IN ('steam', 'retroachievements')
     OR (platform = 'guildwars2' AND stored >= earned AND earned > 0)
     OR (platform NOT IN ('steam', 'retroachievements', 'guildwars2') AND stored >= total AND total > 0)))
  OR (platform = 'xbox' AND earned = 0 AND total > 0), false)
