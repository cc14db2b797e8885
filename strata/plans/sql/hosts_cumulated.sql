WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
act AS (SELECT DISTINCT host, CAST(timezone('UTC', event_time) AS DATE) AS dt FROM web_events)
SELECT host, list(dt ORDER BY dt) AS dates_active, d.d AS date
FROM act, d WHERE act.dt <= d.d
GROUP BY host, d.d
