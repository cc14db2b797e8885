WITH e AS (
  SELECT user_id, device_id, CAST(timezone('UTC', event_time) AS DATE) AS dt FROM web_events),
d AS (SELECT max(dt) AS d FROM e),
act AS (
  SELECT DISTINCT e.user_id, v.browser_type, e.dt
  FROM e JOIN devices v USING (device_id) WHERE e.user_id IS NOT NULL AND e.dt IS NOT NULL)
SELECT user_id, browser_type,
       CAST(sum(CASE WHEN d.d - dt < 32 THEN 1::BIGINT << (31 - (d.d - dt))::INTEGER ELSE 0 END) AS BIGINT) AS datelist_int,
       d.d AS date
FROM act, d GROUP BY user_id, browser_type, d.d
