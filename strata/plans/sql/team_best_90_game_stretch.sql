WITH gm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NOT NULL) DESC, game_date_est DESC NULLS LAST, "game_status_text" DESC NULLS LAST, "home_team_id" DESC NULLS LAST, "visitor_team_id" DESC NULLS LAST, "season" DESC NULLS LAST, "team_id_home" DESC NULLS LAST, "pts_home" DESC NULLS LAST, "fg_pct_home" DESC NULLS LAST, "ft_pct_home" DESC NULLS LAST, "fg3_pct_home" DESC NULLS LAST, "ast_home" DESC NULLS LAST, "reb_home" DESC NULLS LAST, "team_id_away" DESC NULLS LAST, "pts_away" DESC NULLS LAST, "fg_pct_away" DESC NULLS LAST, "ft_pct_away" DESC NULLS LAST, "fg3_pct_away" DESC NULLS LAST, "ast_away" DESC NULLS LAST, "reb_away" DESC NULLS LAST, "home_team_wins" DESC NULLS LAST) AS rn
    FROM games) WHERE rn = 1),
t AS (
  SELECT home_team_id AS team_id, game_date_est, game_id,
         CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS win
  FROM gm WHERE home_team_wins IS NOT NULL
  UNION ALL
  SELECT visitor_team_id, game_date_est, game_id, CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END
  FROM gm WHERE home_team_wins IS NOT NULL),
w AS (
  SELECT team_id, sum(win) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
                                 ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s
  FROM t)
SELECT team_id, count(*) AS num_games, CAST(max(s) AS BIGINT) AS max_wins_90 FROM w GROUP BY team_id
