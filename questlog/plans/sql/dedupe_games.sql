-- Keeper per lower-case Xbox name: highest max earned, then max total, then lowest id.
WITH p AS (SELECT platform_game_id, max(earned_achievements) AS e, max(total_achievements) AS t
           FROM user_games GROUP BY ALL),
g AS (SELECT g.id, lower(g.name) AS k, coalesce(p.e, 0) AS e, coalesce(p.t, 0) AS t
      FROM platform_games g LEFT JOIN p ON p.platform_game_id = g.id WHERE g.platform = 'xbox'),
r AS (SELECT *, first_value(id) OVER (PARTITION BY k ORDER BY e DESC, t DESC, id) AS keeper_id FROM g)
SELECT id, keeper_id, id = keeper_id AS keep FROM r
