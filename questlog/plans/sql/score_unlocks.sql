-- Rarity tier and score of every unlocked state whose achievement exists.
SELECT ua.linked_account_id, ua.achievement_id,
       CASE WHEN a.rarity_pct IS NULL THEN NULL WHEN a.rarity_pct <= 1 THEN 'Legendary'
            WHEN a.rarity_pct <= 5 THEN 'Epic' WHEN a.rarity_pct <= 20 THEN 'Rare'
            WHEN a.rarity_pct <= 50 THEN 'Uncommon' ELSE 'Common' END AS tier,
       CASE WHEN a.rarity_pct IS NULL THEN 15 WHEN a.rarity_pct <= 1 THEN 200
            WHEN a.rarity_pct <= 5 THEN 100 WHEN a.rarity_pct <= 20 THEN 50
            WHEN a.rarity_pct <= 50 THEN 25 ELSE 10 END AS score
FROM user_achievements ua JOIN achievements a ON a.id = ua.achievement_id
WHERE ua.unlocked
