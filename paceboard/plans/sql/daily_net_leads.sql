WITH e AS (
  SELECT upper(rtrim(employee_code)) AS employee_code, activity_date,
         lower(rtrim(event_name)) AS n, lower(rtrim(channel)) AS ch
  FROM activity WHERE activity_date IS NOT NULL
)
SELECT employee_code, activity_date,
  CAST(sum(CASE WHEN ch = 'web' AND n IN ('web lead', 'transfer in') THEN 1
                WHEN ch = 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_web_leads,
  CAST(sum(CASE WHEN ch <> 'web' AND n IN ('router call', 'transfer in') THEN 1
                WHEN ch <> 'web' AND n = 'transfer out' THEN -1 ELSE 0 END) AS BIGINT) AS net_router_leads,
  count(*) FILTER (WHERE ch = 'web' AND n = 'web lead') AS gross_web_leads,
  count(*) FILTER (WHERE ch <> 'web' AND n = 'router call') AS gross_router_leads,
  count(*) FILTER (WHERE n = 'transfer in') AS transfers_in,
  count(*) FILTER (WHERE n = 'transfer out') AS transfers_out
FROM e GROUP BY employee_code, activity_date
