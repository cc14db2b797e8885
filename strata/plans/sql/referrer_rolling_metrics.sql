WITH j AS (
  SELECT CASE WHEN strpos(e.referrer, 'linkedin') > 0 THEN 'Linkedin'
              WHEN strpos(e.referrer, 't.co') > 0 THEN 'Twitter'
              WHEN strpos(e.referrer, 'google') > 0 THEN 'Google'
              WHEN strpos(e.referrer, 'lnkd') > 0 THEN 'Linkedin'
              WHEN strpos(e.referrer, 'brightlane.io') > 0 THEN 'On Site'
              ELSE e.referrer END AS referrer,
         e.url, CAST(timezone('UTC', e.event_time) AS DATE) AS event_date
  FROM web_events e JOIN devices v ON e.device_id = v.device_id),
daily AS (
  SELECT referrer, url, event_date, count(*) AS count
  FROM j WHERE referrer IS NOT NULL GROUP BY ALL),
m AS (
  SELECT *,
    sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date
                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS weekly_rolling_count,
    sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date
                     ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING) AS previous_weekly_rolling_count,
    sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_total,
    CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY referrer, url,
                                             date_trunc('month', event_date)) AS pct_of_month,
    CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY referrer, url) AS pct_of_total,
    sum(count) OVER (PARTITION BY referrer, url) AS total
  FROM daily)
SELECT referrer, url, event_date, count,
       CAST(weekly_rolling_count AS BIGINT) AS weekly_rolling_count,
       CAST(previous_weekly_rolling_count AS BIGINT) AS previous_weekly_rolling_count,
       CAST(rolling_total AS BIGINT) AS rolling_total, pct_of_month, pct_of_total
FROM m WHERE total > 500
