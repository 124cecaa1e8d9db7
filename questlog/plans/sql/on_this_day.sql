-- Unlocks from earlier years on 15 June (the default reference date 2024-06-15).
SELECT la.user_id, ua.linked_account_id, ua.achievement_id, ua.unlocked_at,
       (2024 - year(ua.unlocked_at AT TIME ZONE 'UTC'))::INTEGER AS years_ago,
       a.name AS achievement_name, g.name AS game_name, g.platform
FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
JOIN achievements a ON a.id = ua.achievement_id JOIN platform_games g ON g.id = a.platform_game_id
WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL
  AND month(ua.unlocked_at AT TIME ZONE 'UTC') = 6 AND day(ua.unlocked_at AT TIME ZONE 'UTC') = 15
  AND (ua.unlocked_at AT TIME ZONE 'UTC')::DATE <> DATE '2024-06-15'
