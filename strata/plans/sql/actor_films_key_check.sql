SELECT actorid, filmid, count(*) AS num_rows
FROM actor_films GROUP BY actorid, filmid
HAVING count(*) > 1 OR actorid IS NULL OR filmid IS NULL
