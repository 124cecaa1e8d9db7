-- Busiest day and month per user, ties to the earliest.
WITH t AS (
  SELECT la.user_id, (ua.unlocked_at AT TIME ZONE 'UTC')::DATE AS day
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL),
d AS (SELECT user_id, day, count(*) AS n,
             row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, day) AS r
      FROM t GROUP BY user_id, day),
m AS (SELECT user_id, date_trunc('month', day)::DATE AS month, count(*) AS n,
             row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, date_trunc('month', day)) AS r
      FROM t GROUP BY user_id, date_trunc('month', day))
SELECT d.user_id, d.day AS best_day, d.n::BIGINT AS best_day_count, m.month AS best_month,
       m.n::BIGINT AS best_month_count
FROM d JOIN m ON m.user_id = d.user_id AND m.r = 1 WHERE d.r = 1
