-- Every achievement of every owned game with the owning account's unlock state (no filters).
SELECT la.user_id, ug.linked_account_id, a.id AS achievement_id, a.platform_game_id, g.platform, a.name,
       a.rarity_pct, a.points, ua.unlocked, ua.unlocked_at
FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
JOIN platform_games g ON g.id = ug.platform_game_id
JOIN achievements a ON a.platform_game_id = ug.platform_game_id
LEFT JOIN user_achievements ua ON ua.linked_account_id = ug.linked_account_id AND ua.achievement_id = a.id
WHERE la.user_id IS NOT NULL
