-- Account status, error text and cursor after folding counted sync runs.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY linked_account_id ORDER BY started_at DESC NULLS LAST, id DESC) AS k
  FROM sync_runs WHERE linked_account_id IS NOT NULL AND status IN ('ok', 'error')),
okf AS (SELECT linked_account_id, max(finished_at) AS f FROM sync_runs
        WHERE linked_account_id IS NOT NULL AND status = 'ok' GROUP BY ALL)
SELECT a.id,
       CASE WHEN r.id IS NULL THEN a.status WHEN r.status = 'ok' THEN 'connected' ELSE 'error' END AS status,
       CASE WHEN r.id IS NULL THEN a.last_error WHEN r.status = 'ok' THEN NULL ELSE left(r.detail, 500) END
         AS last_error,
       CASE WHEN r.id IS NULL THEN a.last_synced_at
            WHEN okf.f IS NULL THEN a.last_synced_at
            WHEN a.last_synced_at IS NULL THEN okf.f
            ELSE greatest(a.last_synced_at, okf.f) END AS last_synced_at
FROM linked_accounts a LEFT JOIN r ON r.linked_account_id = a.id AND r.k = 1
LEFT JOIN okf ON okf.linked_account_id = a.id
