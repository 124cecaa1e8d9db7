-- PSN library rows: totals summed over trophy tiers; no id or total 0 dropped.
WITH r AS (SELECT account_id, fetched_at, unnest(json_extract(body, '$.trophyTitles[*]')) AS x
           FROM landed_responses WHERE platform = 'psn' AND endpoint = 'trophy_titles' AND status = 200
             AND json_valid(body)),
v AS (SELECT account_id, fetched_at, json_extract_string(x, '$.npCommunicationId') AS id,
             json_extract_string(x, '$.trophyTitleName') AS title, json_extract_string(x, '$.trophyTitleIconUrl') AS icon,
             coalesce(json_extract(x, '$.definedTrophies.bronze')::INT, 0) + coalesce(json_extract(x, '$.definedTrophies.silver')::INT, 0)
             + coalesce(json_extract(x, '$.definedTrophies.gold')::INT, 0) + coalesce(json_extract(x, '$.definedTrophies.platinum')::INT, 0) AS total,
             coalesce(json_extract(x, '$.earnedTrophies.bronze')::INT, 0) + coalesce(json_extract(x, '$.earnedTrophies.silver')::INT, 0)
             + coalesce(json_extract(x, '$.earnedTrophies.gold')::INT, 0) + coalesce(json_extract(x, '$.earnedTrophies.platinum')::INT, 0) AS earned
      FROM r)
SELECT DISTINCT account_id, id AS platform_app_id, coalesce(title, id) AS name, icon AS icon_url, earned, total,
       0 AS playtime_minutes, fetched_at
FROM v WHERE id IS NOT NULL AND total <> 0
