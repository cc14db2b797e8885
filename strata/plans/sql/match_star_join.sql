SELECT d.match_id, m.mapid, m.playlist_id, d.player_gamertag, d.player_total_kills,
       a.medal_id, md.name AS medal_name, a.count AS medal_count
FROM match_details d JOIN matches m ON m.match_id = d.match_id
LEFT JOIN medal_awards a ON a.match_id = d.match_id AND a.player_gamertag = d.player_gamertag
LEFT JOIN medals md ON md.medal_id = a.medal_id
