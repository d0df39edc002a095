-- Open core loans per agent, counted by distinct application time.
SELECT a.employee_code, a.agent_name, CAST(count(DISTINCT l.application_ts) AS BIGINT) AS open_loans
FROM agents a JOIN loans l ON upper(rtrim(l.employee_code)) = a.employee_code
WHERE (lower(l.program) LIKE '%yr co%' OR lower(l.program) LIKE '%yr rt%')
  AND l.in_process_ts IS NOT NULL AND l.denied_ts IS NULL AND l.funded_ts IS NULL
  AND l.withdrawn_ts IS NULL AND l.rescinded_ts IS NULL
GROUP BY a.employee_code, a.agent_name
