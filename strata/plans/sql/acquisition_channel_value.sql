WITH hits AS (SELECT * FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
starts AS (SELECT user_id, min(event_time) AS t, bool_or(url = '/signup') AS signed_up FROM hits GROUP BY user_id),
users AS (
  SELECT s.user_id, min(h.referrer) AS referrer, coalesce(any_value(s.signed_up), false) AS signed_up
  FROM starts s JOIN hits h ON h.user_id = s.user_id AND h.event_time = s.t GROUP BY s.user_id),
ledger AS (
  SELECT user_id, sum(amount_cents) FILTER (entry_type = 'revenue') AS revenue,
         sum(amount_cents) FILTER (entry_type = 'cost') AS cost
  FROM ledger_entries GROUP BY user_id)
SELECT CASE WHEN strpos(referrer, 'linkedin') > 0 THEN 'Linkedin' WHEN strpos(referrer, 't.co') > 0 THEN 'Twitter'
            WHEN strpos(referrer, 'google') > 0 THEN 'Google' WHEN strpos(referrer, 'lnkd') > 0 THEN 'Linkedin'
            WHEN strpos(referrer, 'brightlane.io') > 0 THEN 'On Site' ELSE referrer END AS channel,
       count(*) AS num_users, count(*) FILTER (signed_up) AS signed_up_users,
       CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue_cents,
       CAST(sum(coalesce(revenue, 0) - coalesce(cost, 0)) AS BIGINT) AS profit_cents,
       sum(coalesce(revenue, 0) - coalesce(cost, 0)) / count(*) AS profit_per_user
FROM users LEFT JOIN ledger USING (user_id) GROUP BY channel
