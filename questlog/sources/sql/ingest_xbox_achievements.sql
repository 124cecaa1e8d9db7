-- Modern Xbox achievement rows with gamerscore, rarity and unlock time.
WITH r AS (SELECT account_id, request_key, fetched_at, unnest(json_extract(body, '$.achievements[*]')) AS x
           FROM landed_responses WHERE platform = 'xbox' AND endpoint = 'achievements' AND status = 200
             AND json_valid(body)),
v AS (SELECT *, json_extract_string(x, '$.progressState') = 'Achieved' AS got,
             try_cast(regexp_replace(json_extract_string(x, '$.progression.timeUnlocked'), '(\.\d{6})\d+', '\1')
                      AS TIMESTAMPTZ) AS t,
             list_filter(coalesce(json_extract(x, '$.rewards[*]'), []), lambda w: json_extract_string(w, '$.type') = 'Gamerscore') AS gs,
             list_filter(coalesce(json_extract(x, '$.mediaAssets[*]'), []), lambda m: json_extract_string(m, '$.type') = 'Icon') AS icons
      FROM r WHERE json_extract_string(x, '$.id') IS NOT NULL)
SELECT DISTINCT account_id, request_key AS platform_app_id, json_extract_string(x, '$.id') AS platform_ach_id,
       json_extract_string(x, '$.name') AS name,
       CASE WHEN coalesce(json_extract_string(x, '$.description'), '') <> '' THEN json_extract_string(x, '$.description')
            ELSE json_extract_string(x, '$.lockedDescription') END AS description,
       json_extract_string(icons[1], '$.url') AS icon_url,
       coalesce(try_cast(json_extract_string(gs[1], '$.value') AS DOUBLE)::BIGINT::INT,
                try_cast(json_extract_string(x, '$.gamerscore') AS DOUBLE)::BIGINT::INT) AS points,
       try_cast(json_extract_string(x, '$.rarity.currentPercentage') AS DOUBLE) AS rarity_pct,
       coalesce(got, false) AS unlocked,
       CASE WHEN got AND year(t) > 1 THEN t END AS unlocked_at, fetched_at
FROM v
