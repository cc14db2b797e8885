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
e AS (SELECT max(season) AS e FROM player_seasons),
firsts AS (SELECT player_name, min(season) AS f FROM dedup GROUP BY player_name),
snap AS (SELECT f.player_name, CAST(s.s AS INTEGER) AS cs FROM firsts f, e, range(f.f, e.e + 1) s(s)),
hist AS (
  SELECT sn.player_name, sn.cs,
         list({'season': d.season, 'gp': d.gp, 'pts': d.pts, 'reb': d.reb, 'ast': d.ast}
              ORDER BY d.season) AS season_stats,
         max(d.season) AS ls
  FROM snap sn JOIN dedup d ON d.player_name = sn.player_name AND d.season <= sn.cs
  GROUP BY sn.player_name, sn.cs)
SELECT h.player_name, d.height, d.college, d.country, d.draft_year, d.draft_round, d.draft_number,
       h.season_stats,
       CASE WHEN d.pts > 20 THEN 'star' WHEN d.pts > 15 THEN 'good'
            WHEN d.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(h.cs - h.ls AS INTEGER) AS years_since_last_season,
       h.cs AS current_season, h.ls = h.cs AS is_active
FROM hist h JOIN dedup d ON d.player_name = h.player_name AND d.season = h.ls
