-- 53 Sunday-start weeks ending on the Saturday on or after 2025-01-01 (2025-01-04).
WITH h AS (
  SELECT la.user_id, (ua.unlocked_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL
    AND ua.unlocked_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 8904 HOUR
  GROUP BY ALL),
cal AS (SELECT (DATE '2025-01-04' - 370 + i::INTEGER)::DATE AS day, i FROM range(0, 371) r(i))
SELECT u.id AS user_id, cal.day, (cal.i // 7)::INTEGER AS week, (cal.i % 7)::INTEGER AS weekday,
       coalesce(h.n, 0)::BIGINT AS unlocks,
       (CASE WHEN coalesce(h.n, 0) = 0 THEN 0 WHEN h.n <= 2 THEN 1 WHEN h.n <= 5 THEN 2
             WHEN h.n <= 10 THEN 3 ELSE 4 END)::INTEGER AS level,
       cal.day > DATE '2025-01-01' AS is_future
FROM users u CROSS JOIN cal LEFT JOIN h ON h.user_id = u.id AND h.day = cal.day
