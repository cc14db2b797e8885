SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths,
       m.mapid, m.playlist_id, m.is_team_game, m.completion_date
FROM match_details d JOIN matches m ON m.match_id = d.match_id
