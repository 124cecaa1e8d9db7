-- Most similar time-to-beat candidate per due game; misses marked.
WITH due AS (SELECT id FROM platform_games WHERE total_achievements > 0 AND hltb_main IS NULL),
b AS (SELECT due.id, l.*, row_number() OVER (PARTITION BY due.id ORDER BY l.similarity DESC NULLS LAST, l.rank,
                                               l.main_story DESC NULLS LAST, l.main_extra DESC NULLS LAST,
                                               l.completionist DESC NULLS LAST) AS k
      FROM due JOIN lookup_candidates l ON l.provider = 'time' AND l.target_id = due.id)
SELECT due.id AS platform_game_id,
       CASE WHEN b.main_story > 0 THEN b.main_story ELSE -1.0 END AS hltb_main,
       CASE WHEN b.main_extra > 0 THEN b.main_extra END AS hltb_extra,
       CASE WHEN b.completionist > 0 THEN b.completionist END AS hltb_complete
FROM due LEFT JOIN b ON b.id = due.id AND b.k = 1
