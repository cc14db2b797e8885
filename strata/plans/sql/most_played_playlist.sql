SELECT playlist_id, count(DISTINCT match_id) AS num_matches
FROM matches WHERE playlist_id IS NOT NULL
GROUP BY playlist_id ORDER BY num_matches DESC, playlist_id LIMIT 1
