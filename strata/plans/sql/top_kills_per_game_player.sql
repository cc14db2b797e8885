WITH d AS (SELECT DISTINCT * FROM match_details WHERE player_gamertag IS NOT NULL)
SELECT player_gamertag, avg(player_total_kills) AS avg_kills, count(DISTINCT match_id) AS num_matches
FROM d GROUP BY player_gamertag
ORDER BY avg_kills DESC NULLS LAST, player_gamertag
LIMIT 1
