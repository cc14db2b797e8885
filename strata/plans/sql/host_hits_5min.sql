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
                          '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z'))
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start, host, count(host) AS num_hits
FROM parsed GROUP BY ALL
