WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
days AS (
  SELECT CAST(r.dt AS DATE) AS dt
  FROM d, range(CAST(date_trunc('month', d.d) AS TIMESTAMP), CAST(d.d AS TIMESTAMP) + INTERVAL 1 DAY,
                INTERVAL 1 DAY) r(dt)),
hits AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS dt, count(*) AS n
  FROM web_events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT 'site_hits' AS metric_name, days.dt AS date, CAST(coalesce(hits.n, 0) AS DOUBLE) AS value
FROM days LEFT JOIN hits ON hits.dt = days.dt
