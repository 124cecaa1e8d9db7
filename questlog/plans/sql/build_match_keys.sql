-- Slug and loose name key of every game and achievement name.
WITH n AS (SELECT 'game' AS source, id, name FROM platform_games
           UNION ALL SELECT 'achievement', id, name FROM achievements)
SELECT source, id,
       regexp_replace(regexp_replace(regexp_replace(lower(name), '[''’]', '', 'g'), '[^a-z0-9]+', '-', 'g'),
                      '^-+|-+$', '', 'g') AS slug,
       regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS name_key
FROM n
