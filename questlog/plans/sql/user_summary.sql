-- Library totals per user, including games without achievements.
WITH lib AS (SELECT la.user_id, ug.* FROM user_games ug
             JOIN linked_accounts la ON la.id = ug.linked_account_id WHERE la.user_id IS NOT NULL),
a AS (SELECT user_id, count(DISTINCT platform_game_id) AS g, sum(earned_achievements) AS e,
             sum(total_achievements) AS p, count(*) FILTER (WHERE completion_pct = 100) AS perfect,
             sum(playtime_minutes) AS play
      FROM lib GROUP BY user_id)
SELECT u.id AS user_id, coalesce(g, 0)::BIGINT AS total_games, coalesce(e, 0)::BIGINT AS total_earned,
       coalesce(p, 0)::BIGINT AS total_possible,
       CASE WHEN coalesce(p, 0) = 0 THEN 0
            ELSE ((2000 * e + p) // (2 * p))::DOUBLE / 10 END::DECIMAL(9,1) AS overall_pct,
       coalesce(perfect, 0)::BIGINT AS perfect_games, coalesce(play, 0)::BIGINT AS total_playtime_minutes
FROM users u LEFT JOIN a ON a.user_id = u.id
