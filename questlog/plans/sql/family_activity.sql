-- The 30 latest events of users visible to the default requester.
WITH req AS (SELECT min(id) AS id FROM users),
v AS (SELECT id, username, display_name, id = (SELECT id FROM req) AS is_you FROM users
      WHERE coalesce(share_stats, false) OR id = (SELECT id FROM req)),
e AS (SELECT e.seq, e.user_id, v.username, v.display_name, v.is_you, e.unlocked_at, e.game_name,
             e.achievement_name, row_number() OVER (ORDER BY e.seq DESC) AS recency
      FROM unlock_events e JOIN v ON v.id = e.user_id)
SELECT recency::INTEGER AS recency, seq, user_id, username, display_name, is_you, unlocked_at, game_name,
       achievement_name
FROM e WHERE recency <= 30
