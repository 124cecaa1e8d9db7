-- One earned award per account, game and award key; the last listed entry wins.
WITH r AS (SELECT account_id, request_key, fetched_at, page, unnest(json_extract(body, '$.list[*]')) AS x,
                  unnest(range(json_array_length(json_extract(body, '$.list'))::BIGINT)) AS pos
           FROM landed_responses WHERE platform IN ('ea', 'ubisoft', 'gog', 'googleplay') AND endpoint = 'earned'
             AND status = 200 AND json_valid(body)),
v AS (SELECT *, list_filter(string_split(coalesce(json_extract_string(x, '$.endpoint'), ''), '/'), lambda s: s <> '') AS segs
      FROM r),
k AS (SELECT account_id, request_key, fetched_at, page, pos, x,
             coalesce(segs[-1], CASE WHEN json_extract_string(x, '$.slug') <> '' THEN json_extract_string(x, '$.slug') END) AS award_key
      FROM v),
b AS (SELECT *, row_number() OVER (PARTITION BY account_id, request_key, award_key
                                   ORDER BY fetched_at DESC, page DESC, pos DESC) AS rk FROM k WHERE award_key IS NOT NULL)
SELECT account_id, request_key AS platform_app_id, award_key,
       CASE WHEN coalesce(try_cast(json_extract_string(x, '$.timestamp') AS DOUBLE)::BIGINT, 0) <> 0
            THEN to_timestamp(try_cast(json_extract_string(x, '$.timestamp') AS DOUBLE)::BIGINT) END AS unlocked_at,
       coalesce(json_extract_string(x, '$.icons.m'), json_extract_string(x, '$.icons.s')) AS icon_url
FROM b WHERE rk = 1
