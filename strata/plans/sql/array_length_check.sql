WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events)
SELECT CAST(date_trunc('month', d.d) AS DATE) AS month_start, 'site_hits' AS metric_name,
       CAST(day(d.d) AS INTEGER) AS array_length, count(DISTINCT e.user_id) AS num_rows
FROM web_events e, d
WHERE e.user_id IS NOT NULL
  AND CAST(timezone('UTC', e.event_time) AS DATE) BETWEEN CAST(date_trunc('month', d.d) AS DATE) AND d.d
GROUP BY d.d
