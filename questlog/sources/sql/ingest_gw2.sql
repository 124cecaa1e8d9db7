-- Guild Wars 2 achievement rows for the fixed title.
WITH r AS (SELECT account_id, fetched_at, unnest(json_extract(body, '$[*]')) AS x
           FROM landed_responses WHERE platform = 'guildwars2' AND endpoint = 'account_achievements'
             AND status = 200 AND json_valid(body))
SELECT DISTINCT account_id, 'gw2' AS platform_app_id, json_extract_string(x, '$.id') AS platform_ach_id,
       NULL::VARCHAR AS name, coalesce(json_extract(x, '$.done')::BOOLEAN, false) AS unlocked,
       NULL::TIMESTAMPTZ AS unlocked_at, NULL::INT AS points, NULL::DOUBLE AS rarity_pct, fetched_at
FROM r WHERE json_extract_string(x, '$.id') IS NOT NULL
