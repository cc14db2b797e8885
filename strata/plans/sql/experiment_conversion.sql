WITH u AS (
  SELECT user_id,
         CAST(CAST('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8) AS UBIGINT)
              AS DOUBLE) / 4294967296.0 AS bucket_value
  FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)),
firsts AS (SELECT user_id, min(event_time) AS exposed FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id),
conv AS (
  SELECT f.user_id,
         EXISTS (SELECT 1 FROM web_events e WHERE e.user_id = f.user_id AND e.url = '/signup'
                 AND e.event_time > f.exposed) AS converted
  FROM firsts f)
SELECT CASE WHEN u.bucket_value < 0.5 THEN 'control' ELSE 'treatment' END AS variant,
       count(*) AS exposed_users, count(*) FILTER (WHERE converted) AS converted_users,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate
FROM conv JOIN u ON u.user_id = conv.user_id
GROUP BY 1
