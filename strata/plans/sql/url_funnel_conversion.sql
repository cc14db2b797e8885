WITH hits AS (
  SELECT DISTINCT url, user_id, event_time,
         CAST(timezone('UTC', event_time) AS DATE) AS dt
  FROM web_events WHERE user_id IS NOT NULL),
marked AS (
  SELECT h.url,
         EXISTS (SELECT 1 FROM hits l WHERE l.user_id = h.user_id AND l.dt = h.dt
                 AND l.event_time > h.event_time) AS followed,
         EXISTS (SELECT 1 FROM hits l WHERE l.user_id = h.user_id AND l.dt = h.dt
                 AND l.event_time > h.event_time AND l.url = '/signup') AS converted
  FROM hits h)
SELECT url, count(*) FILTER (WHERE followed) AS num_hits,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) FILTER (WHERE followed)
         AS conversion_rate
FROM marked
GROUP BY url
HAVING count(*) FILTER (WHERE followed) > 100 AND count(*) FILTER (WHERE converted) > 0
