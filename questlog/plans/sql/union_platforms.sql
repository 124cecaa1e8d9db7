-- Staged library rows of enabled accounts on the eleven known platforms.
SELECT s.account_id, s.platform, s.platform_app_id, s.name, s.earned, s.total, s.is_delete, s.fetched_at
FROM stg_games s JOIN linked_accounts a ON a.id = s.account_id
WHERE a.enabled AND a.platform IN ('steam', 'xbox', 'psn', 'retroachievements', 'epic', 'guildwars2',
                                   'wargaming', 'ea', 'ubisoft', 'gog', 'googleplay')
