-- Longest run of consecutive unlock days per user, ties to the earliest start.
WITH d AS (
  SELECT DISTINCT la.user_id, (ua.unlocked_at AT TIME ZONE 'UTC')::DATE AS day
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL),
g AS (SELECT user_id, day, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS grp FROM d),
r AS (SELECT user_id, min(day) AS s, max(day) AS e, count(*) AS n FROM g GROUP BY user_id, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, s) AS k FROM r)
SELECT user_id, s AS streak_start, e AS streak_end, n::INTEGER AS days FROM b WHERE k = 1
