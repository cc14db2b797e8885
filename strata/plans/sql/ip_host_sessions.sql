WITH parsed AS (
  SELECT record_offset,
         json_extract_string(value, '$.url') AS url,
         json_extract_string(value, '$.referrer') AS referrer,
         json_extract_string(value, '$.user_agent') AS user_agent,
         json_extract_string(value, '$.host') AS host,
         json_extract_string(value, '$.ip') AS ip,
         json_extract_string(value, '$.headers') AS headers,
         strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ')
           AS event_timestamp
  FROM traffic_log
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND regexp_full_match(coalesce(json_extract_string(value, '$.event_time'), ''),
                          '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')),
g AS (
  SELECT ip, host, event_timestamp,
         CASE WHEN event_timestamp - lag(event_timestamp) OVER w > INTERVAL 5 MINUTE
                OR lag(event_timestamp) OVER w IS NULL THEN 1 ELSE 0 END AS new_session
  FROM parsed WHERE ip IS NOT NULL AND host IS NOT NULL
  WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp)),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY ip, host ORDER BY event_timestamp
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g),
sessions AS (
  SELECT ip, host, min(event_timestamp) AS session_start,
         max(event_timestamp) + INTERVAL 5 MINUTE AS session_end, count(*) AS num_events
  FROM s GROUP BY ip, host, sid)
SELECT * FROM sessions
