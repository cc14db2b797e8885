WITH c AS (SELECT DISTINCT * FROM actor_films WHERE year IS NOT NULL AND actorid IS NOT NULL),
py AS (SELECT actorid, year, avg(rating) AS r, max(actor) AS name FROM c GROUP BY actorid, year),
e AS (SELECT max(year) AS e FROM c),
firsts AS (SELECT actorid, min(year) AS f FROM py GROUP BY actorid),
snap AS (SELECT f.actorid, CAST(s.s AS INTEGER) AS cy FROM firsts f, e, range(f.f, e.e + 1) s(s)),
lat AS (
  SELECT sn.actorid, sn.cy, max(py.year) AS ly
  FROM snap sn JOIN py ON py.actorid = sn.actorid AND py.year <= sn.cy GROUP BY sn.actorid, sn.cy),
st AS (
  SELECT lat.actorid, lat.cy, py.name AS actor,
         CASE WHEN py.r > 8 THEN 'star' WHEN py.r > 7 THEN 'good' WHEN py.r > 6 THEN 'average'
              ELSE 'bad' END AS quality_class,
         lat.ly = lat.cy AS is_active
  FROM lat JOIN py ON py.actorid = lat.actorid AND py.year = lat.ly),
runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY actorid ORDER BY cy) AS grp FROM (
    SELECT *, CASE WHEN lag(cy) OVER w IS NOT NULL
                    AND lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                    AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
                   THEN 0 ELSE 1 END AS chg
    FROM st WINDOW w AS (PARTITION BY actorid ORDER BY cy)))
SELECT list(actor ORDER BY cy DESC)[1] AS actor, actorid, any_value(quality_class) AS quality_class,
       any_value(is_active) AS is_active, CAST(min(cy) AS INTEGER) AS start_year,
       CAST(max(cy) AS INTEGER) AS end_year, CAST((SELECT e FROM e) AS INTEGER) AS current_year
FROM runs GROUP BY actorid, grp
