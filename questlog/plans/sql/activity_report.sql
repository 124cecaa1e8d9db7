-- Window unlocks, active days, runs and playtime per user (as of 2025-01-01).
WITH h AS (
  SELECT la.user_id, (ua.unlocked_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL
    AND ua.unlocked_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 8904 HOUR
  GROUP BY ALL),
g AS (SELECT user_id, day, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS grp FROM h),
r AS (SELECT user_id, min(day) AS s, max(day) AS e, count(*) AS n FROM g GROUP BY user_id, grp),
x AS (SELECT user_id, max(n) AS longest,
             max(CASE WHEN s <= DATE '2025-01-01' AND e >= DATE '2025-01-01' THEN DATE '2025-01-01' - s + 1 END) AS ct,
             max(CASE WHEN s <= DATE '2024-12-31' AND e >= DATE '2024-12-31' THEN DATE '2024-12-31' - s + 1 END) AS cy
      FROM r GROUP BY user_id),
w AS (SELECT user_id, sum(n) AS wu, count(*) AS ad FROM h GROUP BY user_id),
p AS (SELECT la.user_id, sum(ug.playtime_minutes) AS play FROM user_games ug
      JOIN linked_accounts la ON la.id = ug.linked_account_id WHERE la.user_id IS NOT NULL GROUP BY ALL)
SELECT u.id AS user_id, coalesce(w.wu, 0)::BIGINT AS window_unlocks, coalesce(w.ad, 0)::BIGINT AS active_days,
       coalesce(x.longest, 0)::INTEGER AS longest_run, coalesce(x.ct, x.cy, 0)::INTEGER AS current_run,
       coalesce(p.play, 0)::BIGINT AS total_playtime_minutes
FROM users u LEFT JOIN x ON x.user_id = u.id LEFT JOIN w ON w.user_id = u.id LEFT JOIN p ON p.user_id = u.id
