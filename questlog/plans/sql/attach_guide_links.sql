-- Guide page links attached to achievements by loose name key.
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
cnt AS (SELECT platform_game_id, count(*) AS n FROM l1 GROUP BY ALL),
a AS (SELECT id, platform_game_id, guide_url, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS name_key FROM achievements)
SELECT a.id AS achievement_id, a.platform_game_id,
       CASE WHEN a.name_key <> '' AND l1.url IS NOT NULL THEN l1.url ELSE a.guide_url END AS guide_url,
       cnt.n::BIGINT AS links_found
FROM a JOIN cnt ON cnt.platform_game_id = a.platform_game_id
LEFT JOIN l1 ON l1.platform_game_id = a.platform_game_id AND l1.name_key = a.name_key
