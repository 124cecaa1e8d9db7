-- Keeper per (game, loose name key): unlocked by someone, described, oldest, lowest id.
WITH u AS (SELECT DISTINCT achievement_id FROM user_achievements WHERE unlocked),
a AS (SELECT a.*, regexp_replace(lower(a.name), '[^a-z0-9]', '', 'g') AS k,
             a.id IN (SELECT achievement_id FROM u) AS un
      FROM achievements a),
r AS (SELECT id, first_value(id) OVER (PARTITION BY platform_game_id, k
                                       ORDER BY un DESC, (description IS NOT NULL) DESC, created_seq, id) AS keeper_id
      FROM a WHERE k <> '')
SELECT id, keeper_id, id = keeper_id AS keep FROM r
