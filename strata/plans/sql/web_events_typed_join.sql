SELECT e.user_id, e.device_id, e.url, coalesce(e.referrer, 'unknown') AS referrer, e.host,
       e.event_time, upper(v.browser_type) AS browser_type, v.os_type
FROM web_events e JOIN devices v ON e.device_id = v.device_id
WHERE e.user_id IS NOT NULL AND e.device_id IS NOT NULL
