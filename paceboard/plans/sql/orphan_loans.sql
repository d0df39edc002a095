SELECT upper(rtrim(employee_code)) AS employee_code, count(*) AS rows, count(DISTINCT loan_id) AS loans,
       min(application_ts) AS first_application_ts, max(application_ts) AS last_application_ts
FROM loans
WHERE employee_code IS NOT NULL
  AND upper(rtrim(employee_code)) NOT IN (SELECT employee_code FROM agents)
GROUP BY 1
