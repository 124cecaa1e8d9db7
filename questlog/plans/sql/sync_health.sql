-- Per platform account and run health.
WITH p AS (SELECT platform FROM linked_accounts WHERE platform IS NOT NULL
           UNION SELECT platform FROM sync_runs WHERE platform IS NOT NULL)
SELECT p.platform,
       (SELECT count(*) FROM linked_accounts a WHERE a.platform = p.platform)::BIGINT AS accounts,
       (SELECT count(*) FROM linked_accounts a WHERE a.platform = p.platform AND a.status = 'error')::BIGINT
         AS accounts_in_error,
       (SELECT count(*) FROM sync_runs r WHERE r.platform = p.platform AND r.status = 'ok')::BIGINT AS runs_ok,
       (SELECT count(*) FROM sync_runs r WHERE r.platform = p.platform AND r.status = 'error')::BIGINT AS runs_error,
       (SELECT count(*) FROM sync_runs r WHERE r.platform = p.platform AND r.status = 'running')::BIGINT
         AS runs_running,
       (SELECT max(finished_at) FROM sync_runs r WHERE r.platform = p.platform AND r.status = 'ok')
         AS last_ok_finished_at
FROM p
