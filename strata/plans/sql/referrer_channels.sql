SELECT referrer,
       CASE WHEN strpos(referrer, 'linkedin') > 0 THEN 'Linkedin'
            WHEN strpos(referrer, 't.co') > 0 THEN 'Twitter'
            WHEN strpos(referrer, 'google') > 0 THEN 'Google'
            WHEN strpos(referrer, 'lnkd') > 0 THEN 'Linkedin'
            WHEN strpos(referrer, 'brightlane.io') > 0 THEN 'On Site'
            ELSE referrer END AS channel,
       count(*) AS num_hits
FROM web_events
GROUP BY referrer
