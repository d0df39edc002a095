WITH e AS (
  SELECT DISTINCT event_id, upper(rtrim(employee_code)) AS event_agent, event_ts
  FROM activity WHERE lower(rtrim(event_name)) IN ('appraisal order', 'initial scrub cleared')
), named AS (
  SELECT e.*, l.loan_id FROM e LEFT JOIN (SELECT DISTINCT * FROM event_loans WHERE loan_id IS NOT NULL) l ON l.event_id = e.event_id
)
SELECT n.event_id, n.loan_id,
       CASE WHEN n.loan_id IS NULL THEN 'no loan number' WHEN c.loan_id IS NULL THEN 'unknown loan'
            WHEN c.appraisal_ts IS NULL THEN 'no order' ELSE 'matched' END AS status,
       n.event_agent, upper(rtrim(c.employee_code)) AS loan_agent, n.event_ts, c.appraisal_ts
FROM named n LEFT JOIN loans_current c ON c.loan_id = n.loan_id
UNION ALL
SELECT NULL, loan_id, 'no event', NULL, upper(rtrim(employee_code)), NULL, appraisal_ts FROM loans_current
WHERE appraisal_ts >= (SELECT min(event_ts) FROM activity) AND loan_id NOT IN (SELECT loan_id FROM named WHERE loan_id IS NOT NULL)
