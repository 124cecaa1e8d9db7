-- Per-account report of one staged round against the current model tables.
WITH games_next AS (
  SELECT platform, platform_app_id FROM platform_games
  UNION SELECT platform, platform_app_id FROM stg_games WHERE NOT is_delete AND trim(name) <> ''),
st AS (SELECT s.* FROM stg_achievements s JOIN games_next g USING (platform, platform_app_id)),
w AS (SELECT *, row_number() OVER (PARTITION BY account_id, platform, platform_app_id, platform_ach_id
                                   ORDER BY fetched_at DESC, unlocked DESC, unlocked_at DESC NULLS LAST) AS k FROM st),
win AS (SELECT w.account_id, w.platform, w.platform_app_id, w.platform_ach_id, w.unlocked, a.id AS achievement_id
        FROM w LEFT JOIN platform_games g ON g.platform = w.platform AND g.platform_app_id = w.platform_app_id
        LEFT JOIN achievements a ON a.platform_game_id = g.id AND a.platform_ach_id = w.platform_ach_id
        WHERE w.k = 1),
cur AS (SELECT linked_account_id AS account_id, achievement_id, unlocked FROM user_achievements),
staged AS (SELECT win.*, cur.unlocked AS cur_unlocked FROM win
           LEFT JOIN cur ON cur.account_id = win.account_id AND cur.achievement_id = win.achievement_id),
after AS (SELECT account_id, unlocked AS u FROM staged
          UNION ALL
          SELECT c.account_id, c.unlocked FROM cur c
          WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.account_id = c.account_id
                                                   AND s.achievement_id = c.achievement_id)),
acc AS (SELECT account_id FROM stg_achievements UNION SELECT account_id FROM stg_games),
acc_known AS (SELECT account_id FROM acc WHERE account_id IN (SELECT id FROM linked_accounts))
SELECT a.account_id,
       (SELECT count(*) FROM (SELECT DISTINCT platform, platform_app_id FROM stg_games g
                              WHERE g.account_id = a.account_id AND NOT g.is_delete))::BIGINT AS games_staged,
       (SELECT count(*) FROM staged s WHERE s.account_id = a.account_id)::BIGINT AS achievements_staged,
       (SELECT count(*) FROM after f WHERE f.account_id = a.account_id AND f.u)::BIGINT AS unlocked_after,
       (SELECT count(*) FROM staged s WHERE s.account_id = a.account_id AND s.unlocked
                                        AND NOT coalesce(s.cur_unlocked, false))::BIGINT AS newly_unlocked,
       (SELECT count(*) FROM staged s WHERE s.account_id = a.account_id AND NOT s.unlocked
                                        AND coalesce(s.cur_unlocked, false))::BIGINT AS reverted
FROM acc_known a
