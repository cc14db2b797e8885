WITH per_device AS (
  SELECT device_id, count(*) AS hits FROM web_events WHERE device_id IS NOT NULL GROUP BY device_id),
hits AS (
  SELECT ifnull(d.os_type, 'unknown') AS os, ifnull(d.device_type, 'unknown') AS device,
         ifnull(d.browser_type, 'unknown') AS browser, p.hits
  FROM devices d JOIN per_device p USING (device_id))
SELECT 'os_type__device_type__browser' AS aggregation_level, os AS os_type, device AS device_type,
       browser AS browser_type, CAST(sum(hits) AS BIGINT) AS number_of_hits
FROM hits GROUP BY os, device, browser
UNION ALL
SELECT 'browser_type', '(overall)', '(overall)', browser, CAST(sum(hits) AS BIGINT) FROM hits GROUP BY browser
UNION ALL
SELECT 'device_type', '(overall)', device, '(overall)', CAST(sum(hits) AS BIGINT) FROM hits GROUP BY device
UNION ALL
SELECT 'os_type', os, '(overall)', '(overall)', CAST(sum(hits) AS BIGINT) FROM hits GROUP BY os
