-- One export document per user: accounts, library and unlocks as ordered lists.
WITH acc AS (
  SELECT user_id, list(struct_pack(platform := platform, external_id := external_id, display_name := display_name,
                                   enabled := enabled, last_synced_at := last_synced_at)
                       ORDER BY platform, external_id) AS accounts
  FROM linked_accounts WHERE user_id IS NOT NULL GROUP BY user_id),
lib AS (
  SELECT la.user_id, list(struct_pack(platform := g.platform, name := g.name, earned := ug.earned_achievements,
                                      total := ug.total_achievements, completion_pct := ug.completion_pct,
                                      playtime_minutes := ug.playtime_minutes, last_played_at := ug.last_played_at)
                          ORDER BY g.platform, g.name, g.id, ug.linked_account_id) AS games
  FROM user_games ug JOIN linked_accounts la ON la.id = ug.linked_account_id
  JOIN platform_games g ON g.id = ug.platform_game_id WHERE la.user_id IS NOT NULL GROUP BY la.user_id),
unl AS (
  SELECT la.user_id, list(struct_pack(platform := g.platform, game_name := g.name, achievement_name := a.name,
                                      unlocked_at := ua.unlocked_at)
                          ORDER BY ua.unlocked_at DESC NULLS LAST, a.id, ua.linked_account_id) AS unlocks
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  JOIN achievements a ON a.id = ua.achievement_id JOIN platform_games g ON g.id = a.platform_game_id
  WHERE ua.unlocked AND la.user_id IS NOT NULL GROUP BY la.user_id)
SELECT u.id AS user_id, u.username, coalesce(acc.accounts, []) AS accounts, coalesce(lib.games, []) AS games,
       coalesce(unl.unlocks, []) AS unlocks
FROM users u LEFT JOIN acc ON acc.user_id = u.id LEFT JOIN lib ON lib.user_id = u.id LEFT JOIN unl ON unl.user_id = u.id
