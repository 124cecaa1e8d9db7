-- Per game, the eight oldest named achievements without a guide link.
WITH r AS (SELECT platform_game_id, id AS achievement_id, name,
                  row_number() OVER (PARTITION BY platform_game_id ORDER BY created_seq, id) AS batch_pos
           FROM achievements WHERE name IS NOT NULL AND guide_url IS NULL)
SELECT platform_game_id, batch_pos::INTEGER AS batch_pos, achievement_id, name FROM r WHERE batch_pos <= 8
