WITH e AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS e FROM web_events),
act AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS dt
  FROM web_events WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(dt) AS first_dt FROM act GROUP BY user_id),
spine AS (
  SELECT f.user_id, f.first_dt, CAST(g.s AS DATE) AS date
  FROM firsts f, e, generate_series(CAST(f.first_dt AS TIMESTAMP), CAST(e.e AS TIMESTAMP),
                                    INTERVAL 1 DAY) g(s)),
hist AS (
  SELECT s.user_id, s.first_dt, s.date, list(a.dt ORDER BY a.dt) AS dates_active,
         max(a.dt) AS last_dt, max(a.dt) FILTER (WHERE a.dt < s.date) AS prev_dt,
         bool_or(a.dt = s.date) AS active
  FROM spine s JOIN act a ON a.user_id = s.user_id AND a.dt <= s.date
  GROUP BY s.user_id, s.first_dt, s.date)
SELECT user_id, first_dt AS first_active_date, last_dt AS last_active_date,
       CASE WHEN date = first_dt THEN 'New'
            WHEN active AND date - prev_dt = 1 THEN 'Retained'
            WHEN active THEN 'Resurrected'
            WHEN date - last_dt = 1 THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
       CASE WHEN date = first_dt THEN 'New'
            WHEN active AND date - prev_dt <= 7 THEN 'Retained'
            WHEN active THEN 'Resurrected'
            WHEN date - last_dt <= 7 THEN 'Retained'
            WHEN date - last_dt = 8 THEN 'Churned'
            ELSE 'Stale' END AS weekly_active_state,
       dates_active, date
FROM hist, e WHERE hist.date = e.e
