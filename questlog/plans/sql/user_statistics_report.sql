-- Completion stats, busiest day, longest streak and anniversaries (2024-06-15) per user.
WITH lib AS (SELECT la.user_id, ug.* FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
             WHERE la.user_id IS NOT NULL AND ug.total_achievements > 0),
gs AS (SELECT user_id, sum(earned_achievements) AS unlocked, count(*) AS games,
              count(*) FILTER (WHERE completion_pct = 100) AS mastered,
              ((2 * sum((completion_pct * 10)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS avg_c
       FROM lib GROUP BY user_id),
t AS (SELECT la.user_id, ua.unlocked_at, (ua.unlocked_at AT TIME ZONE 'UTC')::DATE AS day, ua.achievement_id
      FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
      WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL),
d AS (SELECT user_id, day, count(*) AS n, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, day) AS k
      FROM t GROUP BY user_id, day),
dd AS (SELECT DISTINCT user_id, day FROM t),
isl AS (SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS grp FROM dd),
runs AS (SELECT user_id, max(n) AS longest FROM (SELECT user_id, grp, count(*) AS n FROM isl GROUP BY ALL) GROUP BY user_id),
ann AS (SELECT t.user_id, count(*) AS n FROM t
        JOIN achievements a ON a.id = t.achievement_id JOIN platform_games g ON g.id = a.platform_game_id
        WHERE month(t.day) = 6 AND day(t.day) = 15 AND t.day <> DATE '2024-06-15' GROUP BY t.user_id)
SELECT u.id AS user_id, coalesce(gs.unlocked, 0)::BIGINT AS unlocked, coalesce(gs.games, 0)::BIGINT AS games,
       coalesce(gs.mastered, 0)::BIGINT AS mastered, coalesce(gs.avg_c, 0)::DECIMAL(9,1) AS avg_completion,
       d.day AS best_day, coalesce(d.n, 0)::BIGINT AS best_day_count,
       coalesce(runs.longest, 0)::INTEGER AS longest_streak_days, coalesce(ann.n, 0)::BIGINT AS anniversaries
FROM users u LEFT JOIN gs ON gs.user_id = u.id LEFT JOIN d ON d.user_id = u.id AND d.k = 1
LEFT JOIN runs ON runs.user_id = u.id LEFT JOIN ann ON ann.user_id = u.id
