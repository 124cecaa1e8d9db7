-- Guide link of every achievement after a refresh pass as of 2025-01-01.
WITH p AS (SELECT platform, request_key, fetched_at,
                  regexp_extract_all(body, 'href\s*=\s*["''](/a[0-9]+/[a-z0-9-]+-achievement)["'']', 1) AS urls
           FROM landed_responses WHERE endpoint = 'guide_page' AND status = 200),
r AS (SELECT platform, request_key, fetched_at, unnest(urls) AS url, unnest(range(len(urls)::BIGINT)) AS pos FROM p),
k AS (SELECT *, regexp_replace(lower(regexp_extract(url, '/a[0-9]+/([a-z0-9-]+)-achievement', 1)), '[^a-z0-9]', '', 'g') AS name_key
      FROM r),
links AS (SELECT g.id AS platform_game_id, k.name_key, k.url,
                 row_number() OVER (PARTITION BY k.platform, k.request_key, k.name_key ORDER BY k.fetched_at, k.pos, k.url) AS rk
          FROM k JOIN platform_games g ON g.platform = k.platform AND g.platform_app_id = k.request_key
          WHERE k.name_key <> ''),
l1 AS (SELECT * FROM links WHERE rk = 1),
due AS (SELECT id FROM platform_games WHERE platform IN ('steam', 'xbox')
          AND (guide_links_fetched_at IS NULL OR guide_links_fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 720 HOUR)),
a AS (SELECT id, platform_game_id, guide_url, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS name_key FROM achievements),
paged AS (SELECT a.id, CASE WHEN a.platform_game_id IN (SELECT id FROM due)
                                 AND a.platform_game_id IN (SELECT platform_game_id FROM l1)
                                 AND a.name_key <> '' AND l1.url IS NOT NULL THEN l1.url ELSE a.guide_url END AS g1
          FROM a LEFT JOIN l1 ON l1.platform_game_id = a.platform_game_id AND l1.name_key = a.name_key),
batch AS (SELECT id FROM (SELECT id, row_number() OVER (PARTITION BY platform_game_id ORDER BY created_seq, id) AS b
                          FROM achievements WHERE name IS NOT NULL AND guide_url IS NULL) WHERE b <= 8),
c AS (SELECT l.target_id, l.url, l.rank FROM lookup_candidates l
      WHERE l.provider = 'guide' AND l.rank BETWEEN 1 AND 3
        AND coalesce(regexp_matches(l.url, '/a[0-9]+/[A-Za-z0-9-]+-achievement'), false)),
pick AS (SELECT target_id, url FROM (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY rank, url) AS k FROM c)
         WHERE k = 1)
SELECT paged.id AS achievement_id,
       CASE WHEN paged.g1 IS NULL AND paged.id IN (SELECT id FROM batch) THEN pick.url ELSE paged.g1 END AS guide_url
FROM paged LEFT JOIN pick ON pick.target_id = paged.id
