-- Unlocks per rarity tier per user with a whole-number share.
WITH r AS (
  SELECT la.user_id,
         CASE WHEN a.rarity_pct <= 1 THEN 'Legendary' WHEN a.rarity_pct <= 5 THEN 'Epic'
              WHEN a.rarity_pct <= 20 THEN 'Rare' WHEN a.rarity_pct <= 50 THEN 'Uncommon'
              ELSE 'Common' END AS tier,
         CASE WHEN a.rarity_pct <= 1 THEN 1 WHEN a.rarity_pct <= 5 THEN 2
              WHEN a.rarity_pct <= 20 THEN 3 WHEN a.rarity_pct <= 50 THEN 4 ELSE 5 END AS tier_order
  FROM user_achievements ua JOIN linked_accounts la ON la.id = ua.linked_account_id
  JOIN achievements a ON a.id = ua.achievement_id
  WHERE ua.unlocked AND la.user_id IS NOT NULL AND a.rarity_pct IS NOT NULL),
c AS (SELECT user_id, tier, tier_order, count(*) AS n FROM r GROUP BY ALL)
SELECT user_id, tier, tier_order::INTEGER AS tier_order, n::BIGINT AS unlocks,
       ((200 * n + sum(n) OVER (PARTITION BY user_id)) // (2 * sum(n) OVER (PARTITION BY user_id)))::INTEGER AS share
FROM c
