-- PSN trophy rows with tier points, earned rate and earned time.
WITH r AS (SELECT account_id, request_key, fetched_at, unnest(json_extract(body, '$.trophies[*]')) AS x
           FROM landed_responses WHERE platform = 'psn' AND endpoint = 'trophies' AND status = 200 AND json_valid(body)),
v AS (SELECT *, json_extract_string(x, '$.trophyId') AS tid, json_extract_string(x, '$.trophyType') AS ttype,
             coalesce(json_extract_string(x, '$.earned') = 'true', false) AS got,
             json_extract_string(x, '$.earnedDateTime') AS edt FROM r)
SELECT DISTINCT account_id, request_key AS platform_app_id, tid AS platform_ach_id,
       coalesce(json_extract_string(x, '$.trophyName'), 'Trophy ' || tid) AS name,
       json_extract_string(x, '$.trophyDetail') AS description, json_extract_string(x, '$.trophyIconUrl') AS icon_url,
       CASE WHEN ttype IS NULL THEN 15 WHEN lower(ttype) = 'bronze' THEN 15 WHEN lower(ttype) = 'silver' THEN 30
            WHEN lower(ttype) = 'gold' THEN 90 WHEN lower(ttype) = 'platinum' THEN 300 END AS points,
       try_cast(json_extract_string(x, '$.trophyEarnedRate') AS DOUBLE) AS rarity_pct, got AS unlocked,
       CASE WHEN got AND year(try_cast(regexp_replace(edt, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)) > 1
            THEN try_cast(regexp_replace(edt, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS unlocked_at,
       fetched_at
FROM v WHERE tid IS NOT NULL
