-- Games whose guide links are due as of 2025-01-01.
WITH s AS (SELECT DISTINCT platform_game_id FROM achievements WHERE guide_url IS NULL),
g AS (SELECT id AS platform_game_id, platform,
             platform IN ('steam', 'xbox') AND (guide_links_fetched_at IS NULL
               OR guide_links_fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 720 HOUR) AS page_due,
             id IN (SELECT platform_game_id FROM s) AS search_due
      FROM platform_games)
SELECT * FROM g WHERE page_due OR search_due
