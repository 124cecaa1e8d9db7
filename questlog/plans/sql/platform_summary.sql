-- Per user and platform totals, last successful sync and most-played flag.
WITH lib AS (
  SELECT la.user_id, g.platform, count(*) AS games, sum(ug.earned_achievements) AS earned,
         sum(ug.total_achievements) AS possible, sum(ug.playtime_minutes) AS playtime_minutes
  FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
  JOIN platform_games g ON g.id = ug.platform_game_id
  WHERE la.user_id IS NOT NULL GROUP BY la.user_id, g.platform),
s AS (
  SELECT la.user_id, r.platform, max(r.finished_at) AS last_sync
  FROM sync_runs r JOIN linked_accounts la ON la.id = r.linked_account_id
  WHERE r.status = 'ok' AND la.user_id IS NOT NULL GROUP BY la.user_id, r.platform),
m AS (SELECT user_id, max(coalesce(playtime_minutes, 0)) AS mx FROM lib GROUP BY user_id)
SELECT lib.user_id, lib.platform, games::BIGINT AS games, earned::BIGINT AS earned,
       possible::BIGINT AS possible,
       CASE WHEN possible = 0 THEN 0
            ELSE ((2000 * earned + possible) // (2 * possible))::DOUBLE / 10 END::DECIMAL(9,1) AS pct,
       playtime_minutes::BIGINT AS playtime_minutes, s.last_sync,
       coalesce(playtime_minutes, 0) = m.mx AND m.mx > 0 AS most_played
FROM lib LEFT JOIN s ON s.user_id = lib.user_id AND s.platform = lib.platform
JOIN m ON m.user_id = lib.user_id
