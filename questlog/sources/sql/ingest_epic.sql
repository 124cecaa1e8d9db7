-- Epic library rows keyed by sandbox; no sandbox or no/zero total dropped.
WITH r AS (SELECT account_id, fetched_at,
                  unnest(json_extract(body, '$.data.PlayerProfile.playerProfile.achievementsSummaries.data[*]')) AS x
           FROM landed_responses WHERE platform = 'epic' AND endpoint = 'summaries' AND status = 200 AND json_valid(body))
SELECT DISTINCT account_id, json_extract_string(x, '$.sandboxId') AS platform_app_id,
       json_extract_string(x, '$.product.name') AS name, coalesce(json_extract(x, '$.totalUnlocked')::INT, 0) AS earned,
       json_extract(x, '$.productAchievements.totalAchievements')::INT AS total,
       json_extract_string(x, '$.product.slug') AS store_id, fetched_at
FROM r
WHERE json_extract_string(x, '$.sandboxId') IS NOT NULL
  AND coalesce(json_extract(x, '$.productAchievements.totalAchievements')::INT, 0) <> 0
