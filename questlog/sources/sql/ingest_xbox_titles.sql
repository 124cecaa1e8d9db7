-- Xbox library rows: one title per account and trimmed lower-case name, zero titles dropped.
WITH r AS (SELECT account_id, fetched_at, unnest(json_extract(body, '$.titles[*]')) AS x,
                  unnest(range(json_array_length(json_extract(body, '$.titles'))::BIGINT)) AS pos
           FROM landed_responses WHERE platform = 'xbox' AND endpoint = 'titles' AND status = 200 AND json_valid(body)),
v AS (SELECT account_id, fetched_at, pos, json_extract_string(x, '$.titleId') AS platform_app_id,
             json_extract_string(x, '$.name') AS name, lower(trim(json_extract_string(x, '$.name'))) AS k,
             coalesce(json_extract_string(list_filter(coalesce(json_extract(x, '$.images[*]'), []),
                        lambda i: json_extract_string(i, '$.type') IN ('Icon', 'Tile', 'BrandedKeyArt'))[1], '$.url'),
                      json_extract_string(x, '$.displayImage')) AS icon_url,
             coalesce(json_extract(x, '$.achievement.currentAchievements')::INT, 0) AS earned,
             coalesce(json_extract(x, '$.achievement.totalAchievements')::INT, 0) AS total,
             coalesce(json_extract(x, '$.achievement.totalGamerscore')::INT, 0) AS gamerscore,
             json_extract(x, '$.titleHistory.minutesPlayed')::INT AS playtime_minutes,
             CASE WHEN year(try_cast(regexp_replace(json_extract_string(x, '$.titleHistory.lastTimePlayed'), '(\.\d{6})\d+', '\1')
                                     AS TIMESTAMPTZ)) > 1
                  THEN try_cast(regexp_replace(json_extract_string(x, '$.titleHistory.lastTimePlayed'), '(\.\d{6})\d+', '\1')
                                AS TIMESTAMPTZ) END AS last_played_at,
             coalesce(json_extract(x, '$.achievement.sourceVersion')::INT = 1, false) AS is_360,
             json_extract_string(x, '$.storeId') AS store_id, json_extract_string(x, '$.pfn') AS xbox_pfn
      FROM r WHERE trim(json_extract_string(x, '$.name')) <> ''),
k AS (SELECT *, row_number() OVER (PARTITION BY account_id, k ORDER BY earned DESC, total DESC,
                                   last_played_at DESC NULLS LAST, pos, fetched_at, platform_app_id) AS rk FROM v)
SELECT account_id, platform_app_id, name, icon_url, earned, total, playtime_minutes, last_played_at, is_360,
       store_id, xbox_pfn
FROM k WHERE rk = 1 AND NOT (total = 0 AND gamerscore = 0)
