-- First achievement permalink among each searched achievement's top three results.
WITH c AS (SELECT l.target_id AS achievement_id, l.rank, l.url,
                  coalesce(regexp_matches(l.url, '/a[0-9]+/[A-Za-z0-9-]+-achievement'), false) AS ok
           FROM lookup_candidates l JOIN achievements a ON a.id = l.target_id
           WHERE l.provider = 'guide' AND l.rank BETWEEN 1 AND 3),
b AS (SELECT achievement_id, url, row_number() OVER (PARTITION BY achievement_id ORDER BY rank, url) AS k
      FROM c WHERE ok)
SELECT DISTINCT c.achievement_id, b.url AS guide_url
FROM c LEFT JOIN b ON b.achievement_id = c.achievement_id AND b.k = 1
