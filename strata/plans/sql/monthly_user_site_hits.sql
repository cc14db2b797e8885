WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
hits AS (
  SELECT e.user_id, CAST(timezone('UTC', e.event_time) AS DATE) AS dt, count(*) AS n
  FROM web_events e, d
  WHERE e.user_id IS NOT NULL
    AND CAST(timezone('UTC', e.event_time) AS DATE) BETWEEN CAST(date_trunc('month', d.d) AS DATE) AND d.d
  GROUP BY ALL),
firsts AS (SELECT user_id, min(dt) AS first_found FROM hits GROUP BY user_id),
grid AS (
  SELECT f.user_id, f.first_found, CAST(r.i AS INTEGER) AS i
  FROM firsts f, d, range(1, day(d.d) + 1) r(i))
SELECT g.user_id,
       list(CASE WHEN g.i < day(g.first_found) THEN NULL ELSE coalesce(h.n, 0) END ORDER BY g.i)
         AS hit_array,
       CAST(date_trunc('month', d.d) AS DATE) AS month_start,
       g.first_found AS first_found_date,
       d.d AS date_partition
FROM grid g CROSS JOIN d
LEFT JOIN hits h ON h.user_id = g.user_id AND day(h.dt) = g.i
GROUP BY g.user_id, g.first_found, d.d
