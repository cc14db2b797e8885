WITH gm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NOT NULL) DESC, game_date_est DESC NULLS LAST, "game_status_text" DESC NULLS LAST, "home_team_id" DESC NULLS LAST, "visitor_team_id" DESC NULLS LAST, "season" DESC NULLS LAST, "team_id_home" DESC NULLS LAST, "pts_home" DESC NULLS LAST, "fg_pct_home" DESC NULLS LAST, "ft_pct_home" DESC NULLS LAST, "fg3_pct_home" DESC NULLS LAST, "ast_home" DESC NULLS LAST, "reb_home" DESC NULLS LAST, "team_id_away" DESC NULLS LAST, "pts_away" DESC NULLS LAST, "fg_pct_away" DESC NULLS LAST, "ft_pct_away" DESC NULLS LAST, "fg3_pct_away" DESC NULLS LAST, "ast_away" DESC NULLS LAST, "reb_away" DESC NULLS LAST, "home_team_wins" DESC NULLS LAST) AS rn
    FROM games) WHERE rn = 1)
SELECT game_id AS identifier, 'game' AS type,
       json_object('pts_home', pts_home, 'pts_away', pts_away,
                   'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id
                                        WHEN home_team_wins = 0 THEN visitor_team_id END)
         AS properties
FROM gm
