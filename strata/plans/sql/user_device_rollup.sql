WITH a AS (
  SELECT user_id, device_id, count(*) AS num_events
  FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
  GROUP BY user_id, device_id)
SELECT user_id, max(num_events) AS max_device_hits, CAST(sum(num_events) AS BIGINT) AS total_hits,
       list(DISTINCT device_id ORDER BY device_id) AS devices
FROM a GROUP BY user_id
