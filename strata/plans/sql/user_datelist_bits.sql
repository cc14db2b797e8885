WITH d AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS d FROM web_events),
act AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS dt
  FROM web_events WHERE user_id IS NOT NULL)
SELECT user_id,
       CAST(sum(CASE WHEN d.d - dt BETWEEN 0 AND 31
                     THEN CAST(pow(2, 31 - (d.d - dt)) AS BIGINT) ELSE 0 END) AS BIGINT)
         AS datelist_int,
       d.d AS date
FROM act, d WHERE act.dt <= d.d
GROUP BY user_id, d.d
