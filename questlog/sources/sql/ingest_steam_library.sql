-- Steam library rows with counts from each app's latest detail response.
WITH o AS (SELECT account_id, fetched_at, unnest(json_extract(body, '$.response.games[*]')) AS x
           FROM landed_responses WHERE platform = 'steam' AND endpoint = 'owned_games' AND status = 200
             AND json_valid(body)),
d AS (SELECT account_id, request_key, status, body,
             row_number() OVER (PARTITION BY account_id, request_key ORDER BY fetched_at DESC, page DESC,
                                status DESC, body DESC) AS k
      FROM landed_responses WHERE platform = 'steam' AND endpoint = 'player_achievements'),
c AS (SELECT account_id, request_key AS app,
             CASE WHEN status = 200 AND json_valid(body) AND json_extract_string(body, '$.playerstats.success') = 'true'
                  THEN coalesce(json_array_length(json_extract(body, '$.playerstats.achievements')), 0) ELSE 0 END AS total,
             CASE WHEN status = 200 AND json_valid(body) AND json_extract_string(body, '$.playerstats.success') = 'true'
                  THEN coalesce(len(list_filter(json_extract_string(body, '$.playerstats.achievements[*].achieved'),
                                                lambda a: coalesce(try_cast(a AS DOUBLE), 0) <> 0)), 0)
                  ELSE 0 END AS earned
      FROM d WHERE k = 1)
SELECT DISTINCT o.account_id, json_extract_string(x, '$.appid') AS platform_app_id,
       coalesce(json_extract_string(x, '$.name'), 'App ' || json_extract_string(x, '$.appid')) AS name,
       coalesce(try_cast(json_extract_string(x, '$.playtime_forever') AS DOUBLE)::BIGINT::INT, 0) AS playtime_minutes,
       coalesce(c.earned, 0)::INT AS earned, coalesce(c.total, 0)::INT AS total,
       CASE WHEN coalesce(try_cast(json_extract_string(x, '$.rtime_last_played') AS DOUBLE)::BIGINT, 0) <> 0
            THEN to_timestamp(try_cast(json_extract_string(x, '$.rtime_last_played') AS DOUBLE)::BIGINT) END AS last_played_at,
       o.fetched_at
FROM o LEFT JOIN c ON c.account_id = o.account_id AND c.app = json_extract_string(x, '$.appid')
