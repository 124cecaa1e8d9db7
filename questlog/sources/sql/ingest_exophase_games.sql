-- Exophase-served library rows keyed by the award page slug.
WITH r AS (SELECT platform, account_id, fetched_at, unnest(json_extract(body, '$.games[*]')) AS x
           FROM landed_responses WHERE platform IN ('ea', 'ubisoft', 'gog', 'googleplay') AND endpoint = 'games'
             AND status = 200 AND json_valid(body)),
v AS (SELECT *, regexp_extract(coalesce(json_extract_string(x, '$.meta.endpoint_awards'), ''), '/game/([^/]+)/([^/]+)/', 1) AS slug,
             regexp_extract(coalesce(json_extract_string(x, '$.meta.endpoint_awards'), ''), '/game/([^/]+)/([^/]+)/', 2) AS page
      FROM r)
SELECT DISTINCT account_id, platform, slug AS platform_app_id, page AS page_type,
       coalesce(json_extract_string(x, '$.meta.title'), '') AS name, json_extract_string(x, '$.resource_standard') AS icon_url,
       coalesce(json_extract(x, '$.earned_awards')::INT, 0) AS earned, json_extract(x, '$.total_awards')::INT AS total,
       json_extract(x, '$.master_id')::BIGINT AS master_id, fetched_at
FROM v WHERE slug <> '' AND coalesce(json_extract(x, '$.total_awards')::INT, 0) <> 0
