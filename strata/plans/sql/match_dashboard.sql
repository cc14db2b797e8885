WITH m AS (SELECT *, CAST(timezone('UTC', completion_date) AS DATE) AS completion_day FROM matches),
d AS (SELECT DISTINCT * FROM match_details),
a AS (SELECT DISTINCT * FROM medal_awards),
per_match AS (
  SELECT m.match_id, m.completion_day, m.mapid, m.playlist_id, m.game_mode,
         (SELECT coalesce(sum(player_total_kills), 0) FROM d WHERE d.match_id = m.match_id) AS kills,
         (SELECT coalesce(sum(player_total_deaths), 0) FROM d WHERE d.match_id = m.match_id) AS deaths,
         (SELECT coalesce(sum(a."count"), 0) FROM a WHERE a.match_id = m.match_id) AS medals,
         (SELECT list(player_gamertag) FROM d WHERE d.match_id = m.match_id AND player_gamertag IS NOT NULL) AS players
  FROM m)
SELECT 'exploratory' AS level, completion_day, mapid, playlist_id, game_mode, count(*) AS num_matches,
       coalesce(len(list_distinct(flatten(list(players)))), 0) AS num_players, CAST(sum(kills) AS BIGINT) AS total_kills,
       CAST(sum(deaths) AS BIGINT) AS total_deaths, CAST(sum(medals) AS BIGINT) AS total_medals
FROM per_match GROUP BY completion_day, mapid, playlist_id, game_mode
UNION ALL
SELECT 'executive', completion_day, NULL, NULL, NULL, count(*),
       coalesce(len(list_distinct(flatten(list(players)))), 0), CAST(sum(kills) AS BIGINT),
       CAST(sum(deaths) AS BIGINT), CAST(sum(medals) AS BIGINT)
FROM per_match GROUP BY completion_day
