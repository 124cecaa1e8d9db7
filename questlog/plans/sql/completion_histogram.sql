-- Games with achievements per completion bracket; all six brackets per user.
WITH b(bracket, bracket_order) AS (VALUES ('0%', 1), ('1-25%', 2), ('25-50%', 3), ('50-75%', 4),
                                          ('75-99%', 5), ('100%', 6)),
lib AS (
  SELECT la.user_id,
         CASE WHEN completion_pct = 0 THEN 1 WHEN completion_pct <= 25 THEN 2
              WHEN completion_pct <= 50 THEN 3 WHEN completion_pct <= 75 THEN 4
              WHEN completion_pct < 100 THEN 5 ELSE 6 END AS bo
  FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
  WHERE la.user_id IS NOT NULL AND ug.total_achievements > 0)
SELECT u.id AS user_id, b.bracket, b.bracket_order::INTEGER AS bracket_order,
       (SELECT count(*) FROM lib WHERE lib.user_id = u.id AND lib.bo = b.bracket_order)::BIGINT AS games
FROM users u, b
