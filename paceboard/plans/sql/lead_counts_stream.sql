WITH e AS (
  SELECT DISTINCT event_id, upper(rtrim(employee_code)) AS employee_code,
         CAST(date_trunc('week', activity_date) AS DATE) AS week_start,
         lower(rtrim(event_name)) AS n, lower(rtrim(channel)) AS ch
  FROM activity WHERE activity_date IS NOT NULL
)
SELECT employee_code, week_start,
  CAST(sum(CASE WHEN ch = 'web' AND n IN ('web lead', 'transfer in') THEN 1
                WHEN ch = 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_web_leads,
  CAST(sum(CASE WHEN ch <> 'web' AND n IN ('router call', 'transfer in') THEN 1
                WHEN ch <> 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_router_leads,
  count(*) FILTER (WHERE n = 'credit pull') AS credit_pulls,
  count(*) FILTER (WHERE n = 'pitch') AS pitches,
  count(*) FILTER (WHERE n IN ('appraisal order', 'initial scrub cleared')) AS appraisals_week
FROM e GROUP BY 1, 2
