WITH gd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST, "min" DESC NULLS LAST, "team_abbreviation" DESC NULLS LAST, "team_city" DESC NULLS LAST, "player_name" DESC NULLS LAST, "nickname" DESC NULLS LAST, "start_position" DESC NULLS LAST, "comment" DESC NULLS LAST, "fgm" DESC NULLS LAST, "fga" DESC NULLS LAST, "fg_pct" DESC NULLS LAST, "fg3m" DESC NULLS LAST, "fg3a" DESC NULLS LAST, "fg3_pct" DESC NULLS LAST, "ftm" DESC NULLS LAST, "fta" DESC NULLS LAST, "ft_pct" DESC NULLS LAST, "oreb" DESC NULLS LAST, "dreb" DESC NULLS LAST, "reb" DESC NULLS LAST, "ast" DESC NULLS LAST, "stl" DESC NULLS LAST, "blk" DESC NULLS LAST, "to" DESC NULLS LAST, "pf" DESC NULLS LAST, "plus_minus" DESC NULLS LAST) AS rn
    FROM game_details) WHERE rn = 1),
gm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NOT NULL) DESC, game_date_est DESC NULLS LAST, "game_status_text" DESC NULLS LAST, "home_team_id" DESC NULLS LAST, "visitor_team_id" DESC NULLS LAST, "season" DESC NULLS LAST, "team_id_home" DESC NULLS LAST, "pts_home" DESC NULLS LAST, "fg_pct_home" DESC NULLS LAST, "ft_pct_home" DESC NULLS LAST, "fg3_pct_home" DESC NULLS LAST, "ast_home" DESC NULLS LAST, "reb_home" DESC NULLS LAST, "team_id_away" DESC NULLS LAST, "pts_away" DESC NULLS LAST, "fg_pct_away" DESC NULLS LAST, "ft_pct_away" DESC NULLS LAST, "fg3_pct_away" DESC NULLS LAST, "ast_away" DESC NULLS LAST, "reb_away" DESC NULLS LAST, "home_team_wins" DESC NULLS LAST) AS rn
    FROM games) WHERE rn = 1),
j AS (
  SELECT gd.*, gm.season, gm.home_team_id, gm.visitor_team_id, gm.home_team_wins
  FROM gd JOIN gm ON gm.game_id = gd.game_id),
pts AS (
  SELECT CASE WHEN GROUPING(team_abbreviation) = 0 THEN 'player_team' ELSE 'player_season' END
           AS aggregation_level,
         player_name, team_abbreviation, season,
         CAST(sum(coalesce(pts, 0)) AS DOUBLE) AS total_points, CAST(NULL AS BIGINT) AS games_won
  FROM j
  GROUP BY GROUPING SETS ((player_name, team_abbreviation), (player_name, season))),
wins AS (
  SELECT 'team' AS aggregation_level, CAST(NULL AS VARCHAR) AS player_name, team_abbreviation,
         CAST(NULL AS INTEGER) AS season, CAST(NULL AS DOUBLE) AS total_points,
         count(DISTINCT game_id) FILTER (
           WHERE (team_id = home_team_id AND home_team_wins = 1)
              OR (team_id = visitor_team_id AND home_team_wins = 0)) AS games_won
  FROM j GROUP BY team_abbreviation)
SELECT * FROM pts UNION ALL SELECT * FROM wins
