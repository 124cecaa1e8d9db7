-- RetroAchievements rows, one per key of the Achievements object.
WITH r AS (SELECT l.account_id, l.request_key, l.fetched_at, e.key AS k, e.value AS x
           FROM landed_responses l, json_each(json_extract(l.body, '$.Achievements')) e
           WHERE l.platform = 'retroachievements' AND l.endpoint = 'game_progress' AND l.status = 200
             AND json_valid(l.body)),
v AS (SELECT *, coalesce(json_extract_string(x, '$.DateEarned'), '') <> '' AS got,
             try_cast(json_extract_string(x, '$.TrueRatio') AS DOUBLE) AS ratio FROM r)
SELECT DISTINCT account_id, request_key AS platform_app_id, k AS platform_ach_id,
       coalesce(json_extract_string(x, '$.Title'), '') AS name, json_extract_string(x, '$.Description') AS description,
       CASE WHEN coalesce(json_extract_string(x, '$.BadgeName'), '') <> ''
            THEN 'https://media.retroachievements.org/Badge/' || json_extract_string(x, '$.BadgeName') || '.png' END AS icon_url,
       coalesce(try_cast(json_extract_string(x, '$.Points') AS DOUBLE)::BIGINT::INT, 0) AS points,
       CASE WHEN ratio <> 0 THEN ratio END AS rarity_pct, got AS unlocked,
       CASE WHEN got THEN (try_strptime(json_extract_string(x, '$.DateEarned'), '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC') END AS unlocked_at,
       fetched_at
FROM v
