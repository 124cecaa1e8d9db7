-- Backdrop from the top search hit: hero, no-logo grids, any grids; '' when none.
WITH due AS (SELECT id FROM platform_games WHERE total_achievements > 0 AND sgdb_cover_url IS NULL),
c AS (SELECT due.id, l.rank, l.url,
             CASE WHEN l.kind = 'hero' THEN 1
                  WHEN l.kind = 'grid' AND l.style = 'no_logo' AND l.dimensions = '460x215' THEN 2
                  WHEN l.kind = 'grid' AND l.style = 'no_logo' AND l.dimensions = '920x430' THEN 3
                  WHEN l.kind = 'grid' AND l.dimensions = '460x215' THEN 4
                  WHEN l.kind = 'grid' AND l.dimensions = '920x430' THEN 5 END AS step
      FROM due JOIN lookup_candidates l ON l.provider = 'backdrop' AND l.target_id = due.id
      WHERE l.hit_rank = 1 AND l.url IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY step, rank, url) AS k FROM c WHERE step IS NOT NULL)
SELECT due.id AS platform_game_id, coalesce(b.url, '') AS sgdb_cover_url
FROM due LEFT JOIN b ON b.id = due.id AND b.k = 1
