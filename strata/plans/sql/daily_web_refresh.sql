WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
act AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS dt
  FROM web_events WHERE user_id IS NOT NULL)
SELECT user_id, d.d AS date,
       count(*) FILTER (WHERE d.d - dt BETWEEN 0 AND 31) > 0 AS dim_is_monthly_active,
       CAST(count(*) FILTER (WHERE d.d - dt BETWEEN 0 AND 31) AS INTEGER) AS l32,
       count(*) FILTER (WHERE d.d - dt BETWEEN 0 AND 6) > 0 AS dim_is_weekly_active,
       CAST(count(*) FILTER (WHERE d.d - dt BETWEEN 0 AND 6) AS INTEGER) AS l7,
       count(*) FILTER (WHERE d.d - dt BETWEEN 7 AND 13) > 0 AS dim_is_active_previous_week
FROM act, d WHERE act.dt <= d.d
GROUP BY user_id, d.d
