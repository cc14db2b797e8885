SELECT mapid, count(DISTINCT match_id) AS num_matches
FROM matches WHERE mapid IS NOT NULL
GROUP BY mapid ORDER BY num_matches DESC, mapid LIMIT 1
