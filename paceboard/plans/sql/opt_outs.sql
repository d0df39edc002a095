-- Core loans withdrawn or rescinded after approval in the week 2026-01-19 to 2026-01-21 00:00.
SELECT upper(rtrim(employee_code)) AS employee_code, CAST(count(*) AS BIGINT) AS opt_outs
FROM loans
WHERE (lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%')
  AND coalesce(rescinded_ts, withdrawn_ts) BETWEEN TIMESTAMP '2026-01-19 00:00:00' AND TIMESTAMP '2026-01-21 00:00:00'
  AND coalesce(rescinded_ts, withdrawn_ts) > approved_ts
GROUP BY 1
