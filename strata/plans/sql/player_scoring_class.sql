WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY player_name, season
      ORDER BY pts DESC NULLS LAST, gp DESC NULLS LAST, age DESC NULLS LAST,
               height DESC NULLS LAST, weight DESC NULLS LAST, college DESC NULLS LAST,
               country DESC NULLS LAST, draft_year DESC NULLS LAST, draft_round DESC NULLS LAST,
               draft_number DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST,
               netrtg DESC NULLS LAST, oreb_pct DESC NULLS LAST, dreb_pct DESC NULLS LAST,
               usg_pct DESC NULLS LAST, ts_pct DESC NULLS LAST, ast_pct DESC NULLS LAST) AS rn
    FROM player_seasons) WHERE rn = 1),
cls AS (
  SELECT player_name, season, pts,
         CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good'
              WHEN pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
  FROM dedup)
SELECT player_name, season, pts, scoring_class FROM cls
