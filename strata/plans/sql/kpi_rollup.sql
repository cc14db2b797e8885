WITH per_user AS (
  SELECT user_id, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE)
           AS month,
         host, count(*) AS hits, count(*) FILTER (WHERE url = '/signup') AS signups
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY ALL),
marked AS (
  SELECT *, month = min(month) OVER (PARTITION BY user_id) AS is_new FROM per_user),
rolled AS (
  SELECT month, host, CASE WHEN GROUPING(host) = 1 THEN 'overall' ELSE 'host' END AS level,
         count(DISTINCT user_id) AS active_users,
         count(DISTINCT user_id) FILTER (WHERE is_new) AS new_users,
         CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(signups) AS BIGINT) AS signups
  FROM marked
  GROUP BY GROUPING SETS ((month, host), (month)))
SELECT month, level, host, active_users, new_users, hits, signups,
       CAST(hits AS DOUBLE) / active_users AS hits_per_active_user,
       CAST(signups AS DOUBLE) / hits AS signup_rate,
       CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH
            THEN CAST(active_users - lag(active_users) OVER w AS DOUBLE) / lag(active_users) OVER w
       END AS active_user_growth,
       CAST(signups AS DOUBLE) * 20 AS revenue, CAST(hits AS DOUBLE) * 0.01 AS cost,
       CAST(signups AS DOUBLE) * 20 - CAST(hits AS DOUBLE) * 0.01 AS profit,
       (CAST(signups AS DOUBLE) * 20 - CAST(hits AS DOUBLE) * 0.01) / active_users AS profit_per_active_user
FROM rolled
WINDOW w AS (PARTITION BY level, host ORDER BY month)
