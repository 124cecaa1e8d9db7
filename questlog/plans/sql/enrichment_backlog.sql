-- Games with achievements due per provider (retry and force off).
WITH g AS (SELECT * FROM platform_games WHERE total_achievements > 0),
t AS (SELECT id, trim(regexp_replace(regexp_replace(regexp_replace(name, '[®™©]', '', 'g'),
        '\s*\((windows|pc|xbox|xbox one|xbox series x\|s|xbox 360|ps|ps3|ps4|ps5|playstation|playstation [0-9])\)\s*$', '', 'i'),
        '\s*-\s*(digital\s+)?standard\s+edition\s*$', '', 'i'), E' \t\n\r\x0B\x0C') AS search_title,
        trim(regexp_replace(name, '[®™©]', '', 'g'), E' \t\n\r\x0B\x0C') AS cover_title
      FROM g)
SELECT 'cover' AS provider, g.id AS platform_game_id, g.platform, t.cover_title AS search_title
FROM g JOIN t USING (id) WHERE g.igdb_id IS NULL
UNION ALL
SELECT 'backdrop', g.id, g.platform, t.cover_title FROM g JOIN t USING (id) WHERE g.sgdb_cover_url IS NULL
UNION ALL
SELECT 'time', g.id, g.platform, t.search_title FROM g JOIN t USING (id) WHERE g.hltb_main IS NULL
