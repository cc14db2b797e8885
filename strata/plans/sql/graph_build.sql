WITH gd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST, "min" DESC NULLS LAST, "team_abbreviation" DESC NULLS LAST, "team_city" DESC NULLS LAST, "player_name" DESC NULLS LAST, "nickname" DESC NULLS LAST, "start_position" DESC NULLS LAST, "comment" DESC NULLS LAST, "fgm" DESC NULLS LAST, "fga" DESC NULLS LAST, "fg_pct" DESC NULLS LAST, "fg3m" DESC NULLS LAST, "fg3a" DESC NULLS LAST, "fg3_pct" DESC NULLS LAST, "ftm" DESC NULLS LAST, "fta" DESC NULLS LAST, "ft_pct" DESC NULLS LAST, "oreb" DESC NULLS LAST, "dreb" DESC NULLS LAST, "reb" DESC NULLS LAST, "ast" DESC NULLS LAST, "stl" DESC NULLS LAST, "blk" DESC NULLS LAST, "to" DESC NULLS LAST, "pf" DESC NULLS LAST, "plus_minus" DESC NULLS LAST) AS rn
    FROM game_details) WHERE rn = 1),
pg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY pts DESC NULLS LAST, "team_id" DESC NULLS LAST, "team_abbreviation" DESC NULLS LAST, "team_city" DESC NULLS LAST, "player_name" DESC NULLS LAST, "nickname" DESC NULLS LAST, "start_position" DESC NULLS LAST, "comment" DESC NULLS LAST, "min" DESC NULLS LAST, "fgm" DESC NULLS LAST, "fga" DESC NULLS LAST, "fg_pct" DESC NULLS LAST, "fg3m" DESC NULLS LAST, "fg3a" DESC NULLS LAST, "fg3_pct" DESC NULLS LAST, "ftm" DESC NULLS LAST, "fta" DESC NULLS LAST, "ft_pct" DESC NULLS LAST, "oreb" DESC NULLS LAST, "dreb" DESC NULLS LAST, "reb" DESC NULLS LAST, "ast" DESC NULLS LAST, "stl" DESC NULLS LAST, "blk" DESC NULLS LAST, "to" DESC NULLS LAST, "pf" DESC NULLS LAST, "plus_minus" DESC NULLS LAST) AS rn
    FROM gd WHERE player_id IS NOT NULL AND game_id IS NOT NULL) WHERE rn = 1),
pairs AS (
  SELECT a.player_id AS subject_identifier, b.player_id AS object_identifier,
         CASE WHEN a.team_id IS NOT DISTINCT FROM b.team_id THEN 'shares_team'
              ELSE 'plays_against' END AS edge_type,
         count(*) AS num_games,
         CAST(sum(coalesce(a.pts, 0)) AS DOUBLE) AS subject_points,
         CAST(sum(coalesce(b.pts, 0)) AS DOUBLE) AS object_points
  FROM pg a JOIN pg b ON a.game_id = b.game_id AND a.player_id > b.player_id
  GROUP BY ALL)
SELECT 'vertices' AS graph_table, 'team' AS type, count(DISTINCT team_id) AS num_rows FROM teams
UNION ALL
SELECT 'vertices', 'game', count(DISTINCT game_id) FROM games
UNION ALL
SELECT 'vertices', 'player', count(DISTINCT player_id) FROM game_details WHERE player_id IS NOT NULL
UNION ALL
SELECT 'edges', 'plays_in', count(*) FROM pg
UNION ALL
SELECT 'edges', edge_type, count(*) FROM pairs GROUP BY edge_type
