WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
hits AS (
  SELECT e.user_id, CAST(timezone('UTC', e.event_time) AS DATE) AS dt, count(*) AS n
  FROM web_events e, d
  WHERE e.user_id IS NOT NULL
    AND CAST(timezone('UTC', e.event_time) AS DATE) BETWEEN CAST(date_trunc('month', d.d) AS DATE) AND d.d
  GROUP BY ALL),
users AS (SELECT DISTINCT user_id FROM hits),
grid AS (SELECT u.user_id, CAST(r.i AS INTEGER) AS i FROM users u, d, range(1, day(d.d) + 1) r(i))
SELECT g.user_id, CAST(date_trunc('month', d.d) AS DATE) AS month_start,
       'site_hits' AS metric_name,
       list(CAST(coalesce(h.n, 0) AS DOUBLE) ORDER BY g.i) AS metric_array
FROM grid g CROSS JOIN d
LEFT JOIN hits h ON h.user_id = g.user_id AND day(h.dt) = g.i
GROUP BY g.user_id, d.d
