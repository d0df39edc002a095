-- Weeks from 2025-09-01 to 2026-01-26 per active Refi Plus agent.
WITH weeks AS (
  SELECT CAST(w AS DATE) AS week_start FROM range(DATE '2025-09-01', DATE '2026-01-27', INTERVAL 7 DAY) t(w)
), e AS (
  SELECT upper(rtrim(employee_code)) AS k, CAST(date_trunc('week', activity_date) AS DATE) AS week_start,
         lower(rtrim(event_name)) AS n, lower(rtrim(channel)) AS ch
  FROM activity WHERE activity_date BETWEEN DATE '2025-09-01' AND DATE '2026-02-01'
), m AS (
  SELECT k, week_start,
    CAST(sum(CASE WHEN ch = 'web' AND n IN ('web lead', 'transfer in') THEN 1
                  WHEN ch = 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_web_leads,
    CAST(sum(CASE WHEN ch <> 'web' AND n IN ('router call', 'transfer in') THEN 1
                  WHEN ch <> 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_router_leads,
    count(*) FILTER (WHERE n = 'credit pull') AS credit_pulls,
    count(*) FILTER (WHERE n = 'pitch') AS pitches,
    count(*) FILTER (WHERE n IN ('appraisal order', 'initial scrub cleared')) AS appraisals_week
  FROM e GROUP BY 1, 2
)
SELECT a.employee_code, w.week_start,
       coalesce(m.net_web_leads, 0) AS net_web_leads, coalesce(m.net_router_leads, 0) AS net_router_leads,
       coalesce(m.credit_pulls, 0) AS credit_pulls, coalesce(m.pitches, 0) AS pitches,
       coalesce(m.appraisals_week, 0) AS appraisals_week
FROM agents a CROSS JOIN weeks w
LEFT JOIN m ON m.k = a.employee_code AND m.week_start = w.week_start
WHERE a.active AND a.refi_scope
