-- Pre-process cohort (2025-11-23 to 2025-12-23 00:00) and its fundings, counted through the
-- self-join on agent and loan number; as of 2026-01-22.
WITH b AS (
  SELECT upper(rtrim(employee_code)) AS k, loan_id FROM loans
  WHERE (lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%')
    AND pre_process_ts BETWEEN TIMESTAMP '2025-11-23 00:00:00' AND TIMESTAMP '2025-12-23 00:00:00'
), c AS (
  SELECT upper(rtrim(employee_code)) AS k, loan_id, funded_ts FROM loans
)
SELECT a.employee_code,
       CAST(count(*) AS BIGINT) AS preip_cohort,
       CAST(count(c.funded_ts) AS BIGINT) AS funded_since
FROM agents a
JOIN b ON b.k = a.employee_code
LEFT JOIN c ON c.k = b.k AND c.loan_id = b.loan_id
WHERE a.plus_scope
GROUP BY a.employee_code
