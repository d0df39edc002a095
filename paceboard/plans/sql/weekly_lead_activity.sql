-- Report-week (2026-01-19 to 2026-01-21) lead flow per active Refi Plus agent.
WITH e AS (
  SELECT upper(rtrim(employee_code)) AS k, lower(rtrim(event_name)) AS n, lower(rtrim(channel)) AS ch
  FROM activity WHERE activity_date BETWEEN DATE '2026-01-19' AND DATE '2026-01-21'
), m AS (
  SELECT k,
    CAST(sum(CASE WHEN ch = 'web' AND n IN ('web lead', 'transfer in') THEN 1
                  WHEN ch = 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_web_leads,
    CAST(sum(CASE WHEN ch <> 'web' AND n IN ('router call', 'transfer in') THEN 1
                  WHEN ch <> 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_router_leads,
    count(*) FILTER (WHERE n = 'credit pull') AS credit_pulls,
    count(*) FILTER (WHERE n = 'pitch') AS pitches,
    count(*) FILTER (WHERE n IN ('appraisal order', 'initial scrub cleared')) AS appraisals_week
  FROM e GROUP BY k
)
SELECT a.agent_name, a.employee_code, a.division, a.team,
       coalesce(m.net_web_leads, 0) AS net_web_leads, coalesce(m.net_router_leads, 0) AS net_router_leads,
       coalesce(m.credit_pulls, 0) AS credit_pulls, coalesce(m.pitches, 0) AS pitches,
       coalesce(m.appraisals_week, 0) AS appraisals_week
FROM agents a LEFT JOIN m ON m.k = a.employee_code
WHERE a.active AND a.refi_scope
