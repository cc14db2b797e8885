WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
hits AS (
  SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS dt
  FROM web_events e, d
  WHERE e.user_id IS NOT NULL
    AND CAST(timezone('UTC', e.event_time) AS DATE) BETWEEN CAST(date_trunc('month', d.d) AS DATE) AND d.d)
SELECT CAST(date_trunc('month', d.d) AS DATE) AS month_start,
       count(*) FILTER (WHERE day(dt) = 1 AND day(d.d) >= 1) AS num_hits_first_day,
       count(*) FILTER (WHERE day(dt) = 2 AND day(d.d) >= 2) AS num_hits_second_day,
       count(*) FILTER (WHERE day(dt) = 3 AND day(d.d) >= 3) AS num_hits_third_day
FROM hits, d
GROUP BY d.d
