-- Month-to-date core production per Plus-division agent, as of 2026-01-22 (month_start 2026-01-01).
SELECT a.employee_code, a.agent_name, a.division,
       count(*) FILTER (WHERE l.funded_ts >= TIMESTAMP '2026-01-01 00:00:00') AS funded_month,
       count(*) FILTER (WHERE l.appraisal_ts >= TIMESTAMP '2026-01-01 00:00:00') AS appraisals_month
FROM agents a JOIN loans l ON upper(rtrim(l.employee_code)) = a.employee_code
WHERE a.plus_scope AND (lower(l.program) LIKE '%yr co%' OR lower(l.program) LIKE '%yr rt%')
GROUP BY a.employee_code, a.agent_name, a.division
