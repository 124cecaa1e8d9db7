-- Timed unlocks per user and UTC day since 2025-01-01 minus 371 days.
SELECT la.user_id, (ua.unlocked_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS unlocks
FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
WHERE ua.unlocked AND ua.unlocked_at IS NOT NULL AND la.user_id IS NOT NULL
  AND ua.unlocked_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 8904 HOUR
GROUP BY ALL
