-- Every user's games with achievements (no filters).
SELECT la.user_id, ug.linked_account_id, ug.platform_game_id, g.name, g.platform,
       ug.earned_achievements AS earned, ug.total_achievements AS total, ug.completion_pct,
       ug.playtime_minutes, ug.last_played_at
FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
JOIN platform_games g ON g.id = ug.platform_game_id
WHERE la.user_id IS NOT NULL AND ug.total_achievements > 0
