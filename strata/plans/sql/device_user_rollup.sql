SELECT e.device_id, v.device_type, list(DISTINCT e.user_id ORDER BY e.user_id) AS users,
       count(*) AS num_events
FROM web_events e JOIN devices v ON e.device_id = v.device_id
WHERE e.user_id IS NOT NULL
GROUP BY e.device_id, v.device_type
