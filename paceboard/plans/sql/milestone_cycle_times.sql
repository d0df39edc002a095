WITH f AS (
  SELECT upper(rtrim(employee_code)) AS employee_code,
         (epoch_us(funded_ts) - epoch_us(application_ts)) / 86400000000.0 AS days
  FROM loans_current
  WHERE (lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%')
    AND application_ts IS NOT NULL AND funded_ts IS NOT NULL AND funded_ts >= application_ts
)
SELECT employee_code, count(*) AS funded_loans, median(days) AS median_days, avg(days) AS mean_days,
       max(days) AS max_days
FROM f GROUP BY employee_code
