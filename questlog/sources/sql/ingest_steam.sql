-- Steam achievement rows joined to the latest schema and global percentages by API name.
WITH ok AS (SELECT * FROM landed_responses WHERE platform = 'steam' AND status = 200 AND json_valid(body)),
p AS (SELECT account_id, request_key, fetched_at, unnest(json_extract(body, '$.playerstats.achievements[*]')) AS x
      FROM ok WHERE endpoint = 'player_achievements' AND json_extract_string(body, '$.playerstats.success') = 'true'),
sch AS (SELECT account_id, request_key, body,
               row_number() OVER (PARTITION BY account_id, request_key ORDER BY fetched_at DESC, page DESC, body DESC) AS k
        FROM ok WHERE endpoint = 'schema'),
d AS (SELECT account_id, request_key, unnest(json_extract(body, '$.game.availableGameStats.achievements[*]')) AS y
      FROM sch WHERE k = 1),
pct AS (SELECT account_id, request_key, body,
               row_number() OVER (PARTITION BY account_id, request_key ORDER BY fetched_at DESC, page DESC, body DESC) AS k
        FROM ok WHERE endpoint = 'global_percentages'),
g AS (SELECT account_id, request_key, unnest(json_extract(body, '$.achievementpercentages.achievements[*]')) AS z
      FROM pct WHERE k = 1),
pv AS (SELECT account_id, request_key, fetched_at, json_extract_string(x, '$.apiname') AS apiname,
              json_extract_string(x, '$.achieved') AS achieved, json_extract_string(x, '$.unlocktime') AS ut FROM p),
dv AS (SELECT account_id, request_key, json_extract_string(y, '$.name') AS apiname,
              json_extract_string(y, '$.displayName') AS dn, json_extract_string(y, '$.description') AS descr,
              json_extract_string(y, '$.icon') AS icon FROM d),
gv AS (SELECT account_id, request_key, json_extract_string(z, '$.name') AS apiname,
              try_cast(json_extract_string(z, '$.percent') AS DOUBLE) AS pc FROM g)
SELECT DISTINCT pv.account_id, pv.request_key AS platform_app_id, pv.apiname AS platform_ach_id,
       CASE WHEN coalesce(dv.dn, '') <> '' THEN dv.dn ELSE pv.apiname END AS name, dv.descr AS description,
       dv.icon AS icon_url, NULL::INT AS points, gv.pc AS rarity_pct,
       coalesce(try_cast(pv.achieved AS DOUBLE), CASE WHEN lower(pv.achieved) = 'true' THEN 1.0 END, 0.0) <> 0 AS unlocked,
       CASE WHEN coalesce(try_cast(pv.ut AS DOUBLE)::BIGINT, 0) <> 0 THEN to_timestamp(try_cast(pv.ut AS DOUBLE)::BIGINT) END
         AS unlocked_at,
       pv.fetched_at
FROM pv LEFT JOIN dv ON dv.account_id = pv.account_id AND dv.request_key = pv.request_key AND dv.apiname = pv.apiname
LEFT JOIN gv ON gv.account_id = pv.account_id AND gv.request_key = pv.request_key AND gv.apiname = pv.apiname
