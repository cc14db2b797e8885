WITH u AS (
  SELECT user_id,
         CAST(CAST('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8) AS UBIGINT)
              AS DOUBLE) / 4294967296.0 AS bucket_value
  FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL))
SELECT user_id, 'signup_button' AS experiment,
       CASE WHEN bucket_value < 0.5 THEN 'control' ELSE 'treatment' END AS variant, bucket_value
FROM u
