-- All enrichment columns cleared (all providers, all platforms).
SELECT id, NULL::BIGINT AS igdb_id, NULL::VARCHAR AS sgdb_cover_url, NULL::DOUBLE AS hltb_main,
       NULL::DOUBLE AS hltb_extra, NULL::DOUBLE AS hltb_complete
FROM platform_games
