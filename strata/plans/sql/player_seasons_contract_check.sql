WITH k AS (
  SELECT player_name, season, count(*) AS n FROM player_seasons
  WHERE player_name IS NOT NULL AND season IS NOT NULL GROUP BY ALL)
SELECT 'not_null' AS rule, 'player_name' AS "column",
       count(*) FILTER (WHERE player_name IS NULL) AS bad_rows FROM player_seasons
UNION ALL
SELECT 'not_null', 'season', count(*) FILTER (WHERE season IS NULL) FROM player_seasons
UNION ALL
SELECT 'unique', 'player_name+season', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM k
UNION ALL
SELECT 'range', 'season', count(*) FILTER (WHERE season < 1946 OR season > 2100) FROM player_seasons
UNION ALL
SELECT 'range', 'gp', count(*) FILTER (WHERE gp < 0 OR gp > 82) FROM player_seasons
UNION ALL
SELECT 'range', 'pts', count(*) FILTER (WHERE pts < 0) FROM player_seasons
