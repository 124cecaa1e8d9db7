-- Search titles: symbols, a trailing platform tag and a standard-edition suffix removed.
SELECT id, name,
       trim(regexp_replace(regexp_replace(regexp_replace(name, '[®™©]', '', 'g'),
        '\s*\((windows|pc|xbox|xbox one|xbox series x\|s|xbox 360|ps|ps3|ps4|ps5|playstation|playstation [0-9])\)\s*$', '', 'i'),
        '\s*-\s*(digital\s+)?standard\s+edition\s*$', '', 'i'), E' \t\n\r\x0B\x0C') AS search_title,
       regexp_replace(name, '[®™©]', '', 'g') AS cover_title
FROM platform_games
