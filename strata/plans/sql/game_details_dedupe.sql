WITH gd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST, "min" DESC NULLS LAST, "team_abbreviation" DESC NULLS LAST, "team_city" DESC NULLS LAST, "player_name" DESC NULLS LAST, "nickname" DESC NULLS LAST, "start_position" DESC NULLS LAST, "comment" DESC NULLS LAST, "fgm" DESC NULLS LAST, "fga" DESC NULLS LAST, "fg_pct" DESC NULLS LAST, "fg3m" DESC NULLS LAST, "fg3a" DESC NULLS LAST, "fg3_pct" DESC NULLS LAST, "ftm" DESC NULLS LAST, "fta" DESC NULLS LAST, "ft_pct" DESC NULLS LAST, "oreb" DESC NULLS LAST, "dreb" DESC NULLS LAST, "reb" DESC NULLS LAST, "ast" DESC NULLS LAST, "stl" DESC NULLS LAST, "blk" DESC NULLS LAST, "to" DESC NULLS LAST, "pf" DESC NULLS LAST, "plus_minus" DESC NULLS LAST) AS rn
    FROM game_details) WHERE rn = 1)
SELECT "game_id", "team_id", "team_abbreviation", "team_city", "player_id", "player_name", "nickname", "start_position", "comment", "min", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "to", "pf", "pts", "plus_minus" FROM gd
