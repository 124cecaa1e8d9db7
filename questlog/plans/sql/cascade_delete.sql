-- Remaining rows per table after removing users with id divisible by 7.
WITH d AS (SELECT id FROM users WHERE id % 7 = 0),
ga AS (SELECT id FROM linked_accounts WHERE user_id IN (SELECT id FROM d))
SELECT 'users' AS table_name, (SELECT count(*) FROM users WHERE id NOT IN (SELECT id FROM d))::BIGINT AS rows_remaining, 0::BIGINT AS rows_nulled
UNION ALL SELECT 'linked_accounts', (SELECT count(*) FROM linked_accounts WHERE id NOT IN (SELECT id FROM ga)), 0
UNION ALL SELECT 'user_games', (SELECT count(*) FROM user_games WHERE linked_account_id NOT IN (SELECT id FROM ga)), 0
UNION ALL SELECT 'user_achievements', (SELECT count(*) FROM user_achievements WHERE linked_account_id NOT IN (SELECT id FROM ga)), 0
UNION ALL SELECT 'sync_runs', (SELECT count(*) FROM sync_runs),
                 (SELECT count(*) FROM sync_runs WHERE linked_account_id IN (SELECT id FROM ga))
