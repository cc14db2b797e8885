SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths,
       CAST(timezone('UTC', m.completion_date) AS DATE) AS completion_day
FROM match_details d LEFT JOIN matches m ON m.match_id = d.match_id
