WITH hits AS (
  SELECT user_id, event_time AS t, CAST(timezone('UTC', event_time) AS DATE) AS d
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
users AS (
  SELECT user_id, min(t) AS t, min(d) AS d,
         CASE WHEN CAST(CAST('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8) AS UBIGINT) AS DOUBLE)
                   / 4294967296.0 < 0.5 THEN 'control' ELSE 'treatment' END AS variant
  FROM hits GROUP BY user_id),
entries AS (
  SELECT u.variant, CAST(timezone('UTC', l.entry_time) AS DATE) AS d,
         CASE l.entry_type WHEN 'revenue' THEN amount_cents WHEN 'cost' THEN -amount_cents END AS cents
  FROM ledger_entries l JOIN users u ON u.user_id = l.user_id AND l.entry_time >= u.t),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d
         FROM (SELECT d FROM hits UNION ALL SELECT d FROM entries)),
grid AS (SELECT variant, CAST(d AS DATE) AS d FROM days, (VALUES ('control'), ('treatment')) v(variant))
SELECT g.variant, g.d AS date,
       (SELECT count(*) FROM users u WHERE u.variant = g.variant AND u.d = g.d) AS new_users,
       (SELECT count(*) FROM users u WHERE u.variant = g.variant AND u.d <= g.d) AS exposed_users,
       (SELECT count(DISTINCT h.user_id) FROM hits h JOIN users u USING (user_id)
        WHERE u.variant = g.variant AND h.d = g.d) AS active_users,
       CAST(coalesce((SELECT sum(cents) FROM entries e WHERE e.variant = g.variant AND e.d = g.d), 0) AS BIGINT) AS profit_cents,
       coalesce((SELECT sum(cents) FROM entries e WHERE e.variant = g.variant AND e.d <= g.d), 0)
         / nullif((SELECT count(*) FROM users u WHERE u.variant = g.variant AND u.d <= g.d), 0) AS profit_per_user
FROM grid g
