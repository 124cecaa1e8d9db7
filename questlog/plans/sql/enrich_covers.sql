-- Lowest-ranked qualifying cover candidate per due game; -1 when none qualifies.
WITH due AS (SELECT id, platform FROM platform_games WHERE total_achievements > 0 AND igdb_id IS NULL),
c AS (SELECT due.id, l.rank, l.candidate_id, l.url
      FROM due JOIN lookup_candidates l ON l.provider = 'cover' AND l.target_id = due.id
      WHERE l.url IS NOT NULL AND l.url <> ''
        AND CASE WHEN due.platform = 'xbox' THEN coalesce(list_has_any(l.platform_ids, [12, 49, 169]), false)
                 WHEN due.platform = 'steam' THEN coalesce(list_contains(l.platform_ids, 6), false)
                 ELSE true END),
b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rank, candidate_id, url) AS k FROM c)
SELECT due.id AS platform_game_id, coalesce(b.candidate_id, -1) AS igdb_id,
       replace(replace(b.url, '//', 'https://'), 't_thumb', 't_cover_big_2x') AS cover_url
FROM due LEFT JOIN b ON b.id = due.id AND b.k = 1
