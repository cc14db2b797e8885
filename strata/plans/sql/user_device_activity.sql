SELECT user_id, device_id, count(*) AS num_events,
       coalesce(list(DISTINCT host ORDER BY host) FILTER (WHERE host IS NOT NULL), []) AS hosts
FROM web_events
WHERE user_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY user_id, device_id
