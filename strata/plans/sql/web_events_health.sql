WITH e AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS d FROM web_events),
daily AS (
  SELECT d, count(*) AS num_rows, count(*) FILTER (user_id IS NULL) AS null_user_rows,
         count(*) FILTER (device_id IS NULL OR device_id NOT IN (SELECT device_id FROM devices)) AS unknown_device_rows
  FROM e GROUP BY d),
once AS (SELECT d, count(*) AS n FROM (SELECT DISTINCT * FROM e) GROUP BY d),
days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM e
  UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM e WHERE d IS NULL)),
counted AS (
  SELECT days.d, coalesce(num_rows, 0) AS num_rows, coalesce(num_rows - n, 0) AS repeated_rows,
         coalesce(null_user_rows, 0) AS null_user_rows, coalesce(unknown_device_rows, 0) AS unknown_device_rows
  FROM days LEFT JOIN daily ON days.d IS NOT DISTINCT FROM daily.d LEFT JOIN once ON days.d IS NOT DISTINCT FROM once.d),
usual AS (
  SELECT a.d, avg(b.num_rows) AS usual_rows
  FROM counted a LEFT JOIN counted b ON b.d BETWEEN a.d - 7 AND a.d - 1 GROUP BY a.d)
SELECT c.d AS event_date, c.num_rows, c.repeated_rows, c.null_user_rows, c.unknown_device_rows, u.usual_rows,
       c.num_rows / nullif(u.usual_rows, 0) AS volume_ratio
FROM counted c JOIN usual u ON c.d IS NOT DISTINCT FROM u.d
