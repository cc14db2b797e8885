WITH c AS (SELECT DISTINCT * FROM actor_films WHERE year IS NOT NULL AND actorid IS NOT NULL),
py AS (SELECT actorid, year, avg(rating) AS r, max(actor) AS name FROM c GROUP BY actorid, year),
b AS (SELECT min(year) AS s, max(year) AS e FROM actor_films),
firsts AS (SELECT actorid, min(year) AS f FROM py GROUP BY actorid),
snap AS (
  SELECT f.actorid, CAST(y.y AS INTEGER) AS cy
  FROM firsts f, b, range(greatest(f.f, b.s), b.e + 1) y(y)),
hist AS (
  SELECT sn.actorid, sn.cy,
         list({'film': c.film, 'year': c.year, 'votes': c.votes, 'rating': c.rating,
               'filmid': c.filmid}
              ORDER BY c.year, c.filmid, c.film NULLS FIRST, c.votes NULLS FIRST,
                       c.rating NULLS FIRST) AS films,
         max(c.year) AS ly
  FROM snap sn JOIN c ON c.actorid = sn.actorid AND c.year <= sn.cy
  GROUP BY sn.actorid, sn.cy)
SELECT py.name AS actor, h.actorid, h.films,
       CASE WHEN py.r > 8 THEN 'star' WHEN py.r > 7 THEN 'good' WHEN py.r > 6 THEN 'average'
            ELSE 'bad' END AS quality_class,
       h.ly = h.cy AS is_active, h.cy AS current_year
FROM hist h JOIN py ON py.actorid = h.actorid AND py.year = h.ly
