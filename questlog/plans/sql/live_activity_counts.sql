-- Distinct unlocks (replays ignored) and their points per user and UTC day.
WITH u AS (SELECT DISTINCT user_id, unlocked_at, game_name, platform, platform_game_id, achievement_name,
                           icon_url, points FROM unlock_events)
SELECT user_id, (unlocked_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS unlocks,
       coalesce(sum(points), 0)::BIGINT AS points
FROM u GROUP BY ALL
