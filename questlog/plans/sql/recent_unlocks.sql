-- Per user, the 15 events with the highest arrival sequence (no time filter).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS recency FROM unlock_events)
SELECT user_id, recency::INTEGER AS recency, seq, unlocked_at, game_name, platform, achievement_name, points
FROM r WHERE recency <= 15
