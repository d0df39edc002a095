WITH leads AS (
  SELECT DISTINCT event_id, lower(rtrim(channel)) AS channel, CAST(date_trunc('month', event_ts) AS DATE) AS month
  FROM activity WHERE lower(rtrim(event_name)) IN ('web lead', 'router call')
), loans_of AS (
  SELECT event_id, l.loan_id, l.funded_ts FROM event_loans JOIN loans_current l USING (loan_id)
)
SELECT channel, month, count(DISTINCT leads.event_id) AS leads, count(DISTINCT leads.event_id) FILTER (WHERE loan_id IS NOT NULL) AS applied,
       count(DISTINCT leads.event_id) FILTER (WHERE funded_ts IS NOT NULL) AS funded,
       count(DISTINCT leads.event_id) FILTER (WHERE funded_ts IS NOT NULL) / count(DISTINCT leads.event_id) AS conversion
FROM leads LEFT JOIN loans_of ON loans_of.event_id = leads.event_id GROUP BY channel, month
