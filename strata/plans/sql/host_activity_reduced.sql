WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
hits AS (
  SELECT e.host, CAST(timezone('UTC', e.event_time) AS DATE) AS dt, count(*) AS n,
         count(DISTINCT e.user_id) AS u
  FROM web_events e, d
  WHERE CAST(timezone('UTC', e.event_time) AS DATE) BETWEEN CAST(date_trunc('month', d.d) AS DATE) AND d.d
  GROUP BY ALL),
hosts AS (SELECT DISTINCT host FROM hits),
grid AS (SELECT h.host, CAST(r.i AS INTEGER) AS i FROM hosts h, d, range(1, day(d.d) + 1) r(i))
SELECT g.host, CAST(date_trunc('month', d.d) AS DATE) AS month_start,
       list(coalesce(h.n, 0) ORDER BY g.i) AS hit_array,
       list(coalesce(h.u, 0) ORDER BY g.i) AS unique_visitors
FROM grid g CROSS JOIN d
LEFT JOIN hits h ON h.host IS NOT DISTINCT FROM g.host AND day(h.dt) = g.i
GROUP BY g.host, d.d
