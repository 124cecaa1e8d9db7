-- Unlocks per rarity tier and native points per account and game.
SELECT ua.linked_account_id, a.platform_game_id,
       count(*) FILTER (WHERE a.rarity_pct <= 1)::BIGINT AS legendary,
       count(*) FILTER (WHERE a.rarity_pct > 1 AND a.rarity_pct <= 5)::BIGINT AS epic,
       count(*) FILTER (WHERE a.rarity_pct > 5 AND a.rarity_pct <= 20)::BIGINT AS rare,
       count(*) FILTER (WHERE a.rarity_pct > 20 AND a.rarity_pct <= 50)::BIGINT AS uncommon,
       count(*) FILTER (WHERE a.rarity_pct > 50)::BIGINT AS common,
       coalesce(sum(a.points), 0)::BIGINT AS native_points
FROM user_achievements ua JOIN achievements a ON a.id = ua.achievement_id
WHERE ua.unlocked GROUP BY ALL
