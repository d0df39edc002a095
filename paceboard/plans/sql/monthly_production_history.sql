WITH core AS (
  SELECT upper(rtrim(employee_code)) AS employee_code, loan_id, funded_ts, appraisal_ts FROM loans
  WHERE lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%'
), months AS (
  SELECT employee_code, CAST(date_trunc('month', funded_ts) AS DATE) AS month FROM core WHERE funded_ts IS NOT NULL
  UNION
  SELECT employee_code, CAST(date_trunc('month', appraisal_ts) AS DATE) FROM core WHERE appraisal_ts IS NOT NULL
)
SELECT m.employee_code, m.month,
  (SELECT count(*) FROM core c WHERE c.employee_code IS NOT DISTINCT FROM m.employee_code
     AND CAST(date_trunc('month', c.funded_ts) AS DATE) = m.month) AS funded,
  (SELECT count(*) FROM core c WHERE c.employee_code IS NOT DISTINCT FROM m.employee_code
     AND CAST(date_trunc('month', c.appraisal_ts) AS DATE) = m.month) AS appraisals,
  (SELECT count(DISTINCT c.loan_id) FROM core c WHERE c.employee_code IS NOT DISTINCT FROM m.employee_code
     AND CAST(date_trunc('month', c.funded_ts) AS DATE) = m.month) AS funded_loans
FROM months m
