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
addresses AS (
  SELECT DISTINCT ip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS n
  FROM (SELECT DISTINCT ip, list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS o FROM parsed)
  WHERE len(o) = 4 AND list_min(o) >= 0 AND list_max(o) <= 255 AND len(list_filter(o, lambda x: x IS NULL)) = 0),
places AS (
  SELECT a.ip, arg_min(r, r.ip_to - r.ip_from) AS r
  FROM addresses a JOIN ip_ranges r ON a.n BETWEEN r.ip_from AND r.ip_to GROUP BY a.ip),
enriched AS (
  SELECT parsed.*, CASE WHEN r IS NULL THEN '{}' ELSE CAST(json_object(
           'country', coalesce(r.country_code, ''), 'state', coalesce(r.region_name, ''),
           'city', coalesce(r.city_name, '')) AS VARCHAR) END AS geodata
  FROM parsed LEFT JOIN places USING (ip))
SELECT record_offset, ip, event_timestamp, referrer, host, url, geodata FROM enriched
