-- Monthly native points of timed unlocks per user with a running total.
WITH m AS (
  SELECT la.user_id, date_trunc('month', (ua.unlocked_at AT TIME ZONE 'UTC'))::DATE AS month,
         coalesce(sum(a.points), 0) AS p
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  JOIN achievements a ON a.id = ua.achievement_id
  WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, month, p::BIGINT AS points,
       sum(p) OVER (PARTITION BY user_id ORDER BY month)::BIGINT AS running_total
FROM m
