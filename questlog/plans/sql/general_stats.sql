-- Completion statistics over each user's games with achievements.
WITH lib AS (SELECT la.user_id, ug.* FROM user_games ug
             JOIN linked_accounts la ON la.id = ug.linked_account_id
             WHERE la.user_id IS NOT NULL AND ug.total_achievements > 0),
a AS (SELECT user_id, sum(earned_achievements) AS e, sum(total_achievements) AS t, count(*) AS n,
             count(*) FILTER (WHERE completion_pct = 100) AS mastered,
             count(*) FILTER (WHERE completion_pct >= 80 AND completion_pct < 100) AS finished,
             sum((completion_pct * 10)::BIGINT) AS s10,
             count(*) FILTER (WHERE earned_achievements > 0) AS active,
             count(*) FILTER (WHERE earned_achievements = 0) AS untouched
      FROM lib GROUP BY user_id)
SELECT u.id AS user_id, coalesce(e, 0)::BIGINT AS unlocked, coalesce(t - e, 0)::BIGINT AS locked,
       coalesce(n, 0)::BIGINT AS games, coalesce(mastered, 0)::BIGINT AS mastered,
       coalesce(finished, 0)::BIGINT AS finished,
       CASE WHEN coalesce(n, 0) = 0 THEN 0 ELSE ((2 * s10 + n) // (2 * n))::DOUBLE / 10 END::DECIMAL(9,1)
         AS avg_completion,
       CASE WHEN coalesce(t, 0) = 0 THEN 0
            ELSE ((20000 * e + t) // (2 * t))::DOUBLE / 100 END::DECIMAL(9,2) AS absolute_completion,
       coalesce(active, 0)::BIGINT AS active, coalesce(untouched, 0)::BIGINT AS untouched
FROM users u LEFT JOIN a ON a.user_id = u.id
