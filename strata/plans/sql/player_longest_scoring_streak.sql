WITH gd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST, "min" DESC NULLS LAST, "team_abbreviation" DESC NULLS LAST, "team_city" DESC NULLS LAST, "player_name" DESC NULLS LAST, "nickname" DESC NULLS LAST, "start_position" DESC NULLS LAST, "comment" DESC NULLS LAST, "fgm" DESC NULLS LAST, "fga" DESC NULLS LAST, "fg_pct" DESC NULLS LAST, "fg3m" DESC NULLS LAST, "fg3a" DESC NULLS LAST, "fg3_pct" DESC NULLS LAST, "ftm" DESC NULLS LAST, "fta" DESC NULLS LAST, "ft_pct" DESC NULLS LAST, "oreb" DESC NULLS LAST, "dreb" DESC NULLS LAST, "reb" DESC NULLS LAST, "ast" DESC NULLS LAST, "stl" DESC NULLS LAST, "blk" DESC NULLS LAST, "to" DESC NULLS LAST, "pf" DESC NULLS LAST, "plus_minus" DESC NULLS LAST) AS rn
    FROM game_details) WHERE rn = 1),
pg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY pts DESC NULLS LAST, "team_id" DESC NULLS LAST, "team_abbreviation" DESC NULLS LAST, "team_city" DESC NULLS LAST, "player_name" DESC NULLS LAST, "nickname" DESC NULLS LAST, "start_position" DESC NULLS LAST, "comment" DESC NULLS LAST, "min" DESC NULLS LAST, "fgm" DESC NULLS LAST, "fga" DESC NULLS LAST, "fg_pct" DESC NULLS LAST, "fg3m" DESC NULLS LAST, "fg3a" DESC NULLS LAST, "fg3_pct" DESC NULLS LAST, "ftm" DESC NULLS LAST, "fta" DESC NULLS LAST, "ft_pct" DESC NULLS LAST, "oreb" DESC NULLS LAST, "dreb" DESC NULLS LAST, "reb" DESC NULLS LAST, "ast" DESC NULLS LAST, "stl" DESC NULLS LAST, "blk" DESC NULLS LAST, "to" DESC NULLS LAST, "pf" DESC NULLS LAST, "plus_minus" DESC NULLS LAST) AS rn
    FROM gd WHERE player_id IS NOT NULL AND game_id IS NOT NULL) WHERE rn = 1),
gm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NOT NULL) DESC, game_date_est DESC NULLS LAST, "game_status_text" DESC NULLS LAST, "home_team_id" DESC NULLS LAST, "visitor_team_id" DESC NULLS LAST, "season" DESC NULLS LAST, "team_id_home" DESC NULLS LAST, "pts_home" DESC NULLS LAST, "fg_pct_home" DESC NULLS LAST, "ft_pct_home" DESC NULLS LAST, "fg3_pct_home" DESC NULLS LAST, "ast_home" DESC NULLS LAST, "reb_home" DESC NULLS LAST, "team_id_away" DESC NULLS LAST, "pts_away" DESC NULLS LAST, "fg_pct_away" DESC NULLS LAST, "ft_pct_away" DESC NULLS LAST, "fg3_pct_away" DESC NULLS LAST, "ast_away" DESC NULLS LAST, "reb_away" DESC NULLS LAST, "home_team_wins" DESC NULLS LAST) AS rn
    FROM games) WHERE rn = 1),
j AS (
  SELECT pg.player_id, pg.pts, gm.game_date_est, pg.game_id
  FROM pg LEFT JOIN gm ON gm.game_id = pg.game_id),
r AS (
  SELECT *, coalesce(pts > 10, FALSE) AS ok,
         sum(CASE WHEN coalesce(pts > 10, FALSE) THEN 0 ELSE 1 END) OVER (
           PARTITION BY player_id ORDER BY game_date_est, game_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM j),
runs AS (SELECT player_id, grp, count(*) FILTER (WHERE ok) AS len FROM r GROUP BY ALL),
names AS (SELECT player_id, max(player_name) AS player_name FROM pg GROUP BY player_id)
SELECT runs.player_id, names.player_name, CAST(max(len) AS BIGINT) AS longest_streak
FROM runs JOIN names ON names.player_id = runs.player_id
GROUP BY runs.player_id, names.player_name
