-- Twelve zero-filled months per user and active year.
WITH t AS (
  SELECT la.user_id, year(ua.unlocked_at AT TIME ZONE 'UTC') AS y, month(ua.unlocked_at AT TIME ZONE 'UTC') AS mo,
         a.points
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  LEFT JOIN achievements a ON a.id = ua.achievement_id
  WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL),
ys AS (SELECT DISTINCT user_id, y FROM t),
agg AS (SELECT user_id, y, mo, count(*) AS n, coalesce(sum(points), 0) AS p FROM t GROUP BY ALL)
SELECT ys.user_id, ys.y::INTEGER AS year, g.mo::INTEGER AS month, coalesce(agg.n, 0)::BIGINT AS unlocks,
       coalesce(agg.p, 0)::BIGINT AS points
FROM ys CROSS JOIN range(1, 13) g(mo)
LEFT JOIN agg ON agg.user_id = ys.user_id AND agg.y = ys.y AND agg.mo = g.mo
