-- One staged Xbox title per account, fetch and trimmed lower-case name.
WITH s AS (SELECT *, lower(trim(name)) AS name_key FROM stg_games
           WHERE platform = 'xbox' AND NOT is_delete AND trim(name) <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id, fetched_at, name_key
                                   ORDER BY earned DESC, total DESC, last_played_at DESC NULLS LAST,
                                            platform_app_id) AS k FROM s)
SELECT account_id, fetched_at, name_key, platform_app_id, earned, total FROM r WHERE k = 1
