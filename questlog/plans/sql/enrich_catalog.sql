-- Catalogue enrichment columns after one pass over the backlog (no retries of earlier misses).
WITH g AS (SELECT * FROM platform_games),
cov AS (
  SELECT g.id, l.candidate_id, row_number() OVER (PARTITION BY g.id ORDER BY l.rank, l.candidate_id, l.url) AS k
  FROM g JOIN lookup_candidates l ON l.provider = 'cover' AND l.target_id = g.id
  WHERE g.total_achievements > 0 AND g.igdb_id IS NULL AND l.url IS NOT NULL AND l.url <> ''
    AND CASE WHEN g.platform = 'xbox' THEN coalesce(list_has_any(l.platform_ids, [12, 49, 169]), false)
             WHEN g.platform = 'steam' THEN coalesce(list_contains(l.platform_ids, 6), false) ELSE true END),
bd AS (
  SELECT g.id, l.url, row_number() OVER (PARTITION BY g.id ORDER BY
           CASE WHEN l.kind = 'hero' THEN 1
                WHEN l.kind = 'grid' AND l.style = 'no_logo' AND l.dimensions = '460x215' THEN 2
                WHEN l.kind = 'grid' AND l.style = 'no_logo' AND l.dimensions = '920x430' THEN 3
                WHEN l.kind = 'grid' AND l.dimensions = '460x215' THEN 4
                WHEN l.kind = 'grid' AND l.dimensions = '920x430' THEN 5 END, l.rank, l.url) AS k
  FROM g JOIN lookup_candidates l ON l.provider = 'backdrop' AND l.target_id = g.id
  WHERE g.total_achievements > 0 AND g.sgdb_cover_url IS NULL AND l.hit_rank = 1 AND l.url IS NOT NULL
    AND (l.kind = 'hero' OR (l.kind = 'grid' AND l.dimensions IN ('460x215', '920x430')))),
tt AS (
  SELECT g.id, l.main_story, l.main_extra, l.completionist,
         row_number() OVER (PARTITION BY g.id ORDER BY l.similarity DESC NULLS LAST, l.rank,
                            l.main_story DESC NULLS LAST, l.main_extra DESC NULLS LAST,
                            l.completionist DESC NULLS LAST) AS k
  FROM g JOIN lookup_candidates l ON l.provider = 'time' AND l.target_id = g.id
  WHERE g.total_achievements > 0 AND g.hltb_main IS NULL)
SELECT g.id,
       CASE WHEN g.total_achievements > 0 AND g.igdb_id IS NULL THEN coalesce(cov.candidate_id, -1) ELSE g.igdb_id END
         AS igdb_id,
       CASE WHEN g.total_achievements > 0 AND g.sgdb_cover_url IS NULL THEN coalesce(bd.url, '') ELSE g.sgdb_cover_url END
         AS sgdb_cover_url,
       CASE WHEN g.total_achievements > 0 AND g.hltb_main IS NULL
            THEN CASE WHEN tt.main_story > 0 THEN tt.main_story ELSE -1.0 END ELSE g.hltb_main END AS hltb_main,
       CASE WHEN g.total_achievements > 0 AND g.hltb_main IS NULL
            THEN CASE WHEN tt.main_extra > 0 THEN tt.main_extra END ELSE g.hltb_extra END AS hltb_extra,
       CASE WHEN g.total_achievements > 0 AND g.hltb_main IS NULL
            THEN CASE WHEN tt.completionist > 0 THEN tt.completionist END ELSE g.hltb_complete END AS hltb_complete
FROM g LEFT JOIN cov ON cov.id = g.id AND cov.k = 1 LEFT JOIN bd ON bd.id = g.id AND bd.k = 1
LEFT JOIN tt ON tt.id = g.id AND tt.k = 1
