WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
act AS (
  SELECT DISTINCT e.user_id, v.browser_type, CAST(timezone('UTC', e.event_time) AS DATE) AS dt
  FROM web_events e JOIN devices v ON e.device_id = v.device_id
  WHERE e.user_id IS NOT NULL)
SELECT user_id, browser_type, list(dt ORDER BY dt) AS dates_active, d.d AS date
FROM act, d WHERE act.dt <= d.d
GROUP BY user_id, browser_type, d.d
