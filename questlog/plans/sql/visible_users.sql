-- Users visible to the default requester (smallest id): opted in, or the requester.
SELECT id AS user_id, username, id = (SELECT min(id) FROM users) AS is_requester
FROM users
WHERE coalesce(share_stats, false) OR id = (SELECT min(id) FROM users)
