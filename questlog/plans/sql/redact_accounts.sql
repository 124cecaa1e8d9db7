-- Credentials with non-empty secret values masked.
SELECT id, platform, external_id,
       map_from_entries(list_transform(map_entries(credentials), lambda e: struct_pack(
         key := e.key,
         value := CASE WHEN e.value IS NOT NULL AND e.value <> '' AND (
                        (platform IN ('steam', 'retroachievements', 'guildwars2') AND e.key = 'api_key')
                     OR (platform = 'wargaming' AND e.key = 'app_id')
                     OR (platform IN ('ea', 'ubisoft', 'gog', 'googleplay') AND e.key = 'exophase_access_token'))
                  THEN '••••••' ELSE e.value END))) AS credentials
FROM linked_accounts
