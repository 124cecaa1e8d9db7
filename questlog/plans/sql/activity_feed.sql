-- Newest 40 (game, day) groups per user with up to six newest icons.
WITH u AS (
  SELECT la.user_id, a.platform_game_id, (ua.unlocked_at AT TIME ZONE 'UTC')::DATE AS day, ua.unlocked_at,
         a.id AS achievement_id, a.icon_url, g.name AS game_name,
         CASE WHEN coalesce(g.sgdb_cover_url, '') <> '' THEN g.sgdb_cover_url ELSE g.icon_url END AS art
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  JOIN achievements a ON a.id = ua.achievement_id JOIN platform_games g ON g.id = a.platform_game_id
  WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL),
grp AS (
  SELECT user_id, platform_game_id, day, any_value(game_name) AS game_name, any_value(art) AS art,
         count(*) AS unlocks,
         coalesce(list(icon_url ORDER BY unlocked_at DESC, achievement_id) FILTER (WHERE icon_url IS NOT NULL),
                  []::VARCHAR[])[1:6] AS icons
  FROM u GROUP BY user_id, platform_game_id, day),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day DESC, unlocks DESC, platform_game_id) AS feed_rank
      FROM grp)
SELECT user_id, feed_rank::INTEGER AS feed_rank, platform_game_id, game_name, day, unlocks::BIGINT AS unlocks,
       icons, art
FROM r WHERE feed_rank <= 40
