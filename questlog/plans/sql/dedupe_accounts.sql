-- Keeper per (user, platform): Xbox by most library rows then highest id; others highest id.
WITH c AS (SELECT a.id, a.user_id, a.platform,
                  CASE WHEN a.platform = 'xbox'
                       THEN (SELECT count(*) FROM user_games ug WHERE ug.linked_account_id = a.id) ELSE 0 END AS n
           FROM linked_accounts a),
k AS (SELECT *, first_value(id) OVER (PARTITION BY user_id, platform ORDER BY n DESC, id DESC) AS keeper_id FROM c)
SELECT id, keeper_id, id = keeper_id AS keep FROM k
