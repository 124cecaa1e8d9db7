-- Achievements of the default requester's games against every visible owner.
WITH req AS (SELECT min(id) AS id FROM users),
vis AS (SELECT id FROM users WHERE coalesce(share_stats, false) OR id = (SELECT id FROM req)),
mine AS (SELECT DISTINCT ug.platform_game_id FROM user_games ug
         JOIN linked_accounts la ON la.id = ug.linked_account_id
         WHERE la.user_id = (SELECT id FROM req)),
own AS (SELECT DISTINCT ug.platform_game_id, la.user_id FROM user_games ug
        JOIN linked_accounts la ON la.id = ug.linked_account_id
        JOIN vis ON vis.id = la.user_id
        WHERE ug.platform_game_id IN (SELECT platform_game_id FROM mine)),
st AS (SELECT la.user_id, ua.achievement_id, min(ua.unlocked_at) AS unlocked_at
       FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
       WHERE ua.unlocked GROUP BY la.user_id, ua.achievement_id)
SELECT own.platform_game_id, a.id AS achievement_id, own.user_id,
       st.user_id IS NOT NULL AS unlocked, st.unlocked_at, a.rarity_pct
FROM own JOIN achievements a ON a.platform_game_id = own.platform_game_id
LEFT JOIN st ON st.user_id = own.user_id AND st.achievement_id = a.id
