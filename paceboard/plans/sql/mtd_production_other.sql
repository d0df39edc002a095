-- Month-to-date non-core production per agent of any division, as of 2026-01-22.
SELECT a.employee_code, a.agent_name,
       count(*) FILTER (WHERE l.funded_ts >= TIMESTAMP '2026-01-01 00:00:00') AS funded_month_other,
       count(*) FILTER (WHERE l.appraisal_ts >= TIMESTAMP '2026-01-01 00:00:00') AS appraisals_month_other
FROM agents a JOIN loans l ON upper(rtrim(l.employee_code)) = a.employee_code
WHERE l.program IS NOT NULL AND NOT (lower(l.program) LIKE '%yr co%' OR lower(l.program) LIKE '%yr rt%')
GROUP BY a.employee_code, a.agent_name
