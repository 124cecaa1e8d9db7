-- Latest staged unlock state per key.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY account_id, platform, platform_app_id, platform_ach_id
                                        ORDER BY fetched_at DESC, unlocked DESC, unlocked_at DESC NULLS LAST) AS k
           FROM stg_achievements)
SELECT account_id, platform, platform_app_id, platform_ach_id, unlocked, unlocked_at, fetched_at FROM r WHERE k = 1
