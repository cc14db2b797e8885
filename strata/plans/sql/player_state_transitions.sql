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
  FROM dedup),
e AS (SELECT max(season) AS e FROM player_seasons),
firsts AS (SELECT player_name, min(season) AS f FROM cls GROUP BY player_name),
snap AS (SELECT f.player_name, CAST(s.s AS INTEGER) AS cs FROM firsts f, e, range(f.f, e.e + 1) s(s)),
lat AS (
  SELECT sn.player_name, sn.cs, max(c.season) AS ls
  FROM snap sn JOIN cls c ON c.player_name = sn.player_name AND c.season <= sn.cs
  GROUP BY sn.player_name, sn.cs),
st AS (
  SELECT lat.player_name, lat.cs, c.scoring_class, lat.ls = lat.cs AS is_active
  FROM lat JOIN cls c ON c.player_name = lat.player_name AND c.season = lat.ls)
SELECT player_name, cs AS season, is_active,
       CASE WHEN lag(cs) OVER w IS NULL THEN 'New'
            WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
            WHEN lag(is_active) OVER w THEN 'Retired'
            WHEN is_active THEN 'Returned from Retirement'
            ELSE 'Stayed Retired' END AS state
FROM st WINDOW w AS (PARTITION BY player_name ORDER BY cs)
