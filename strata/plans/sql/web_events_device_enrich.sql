SELECT e.user_id, e.device_id, e.url, e.referrer, e.host, e.event_time,
       CAST(timezone('UTC', e.event_time) AS DATE) AS event_date,
       v.browser_type, v.os_type, v.device_type
FROM web_events e LEFT JOIN devices v ON e.device_id = v.device_id
