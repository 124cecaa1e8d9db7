-- First achievement permalink per game and loose name from guide pages.
WITH p AS (SELECT platform, request_key, fetched_at,
                  regexp_extract_all(body, 'href\s*=\s*["''](/a[0-9]+/[a-z0-9-]+-achievement)["'']', 1) AS urls
           FROM landed_responses WHERE endpoint = 'guide_page' AND status = 200),
r AS (SELECT platform, request_key, fetched_at, unnest(urls) AS url, unnest(range(len(urls)::BIGINT)) AS pos FROM p),
k AS (SELECT *, regexp_replace(lower(regexp_extract(url, '/a[0-9]+/([a-z0-9-]+)-achievement', 1)), '[^a-z0-9]', '', 'g') AS name_key
      FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY platform, request_key, name_key ORDER BY fetched_at, pos, url) AS rk
      FROM k WHERE name_key <> '')
SELECT platform, request_key AS platform_app_id, name_key, url FROM b WHERE rk = 1
