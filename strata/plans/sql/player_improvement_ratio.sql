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
per AS (
  SELECT player_name, list(pts ORDER BY season) AS p, max(season) AS last_season
  FROM dedup GROUP BY player_name),
e AS (SELECT max(season) AS e FROM player_seasons)
SELECT player_name, p[1] AS first_pts, p[-1] AS latest_pts,
       CAST(p[-1] AS DOUBLE) / CASE WHEN p[1] = 0 THEN 1.0 ELSE CAST(p[1] AS DOUBLE) END AS improvement,
       last_season = e.e AS is_active
FROM per, e
