SELECT upper(rtrim(employee_code)) AS employee_code, CAST(date_trunc('month', pre_process_ts) AS DATE) AS month,
       count(*) AS cohort, count(funded_ts) AS funded,
       count(*) FILTER (WHERE funded_ts <= pre_process_ts + INTERVAL 720 HOUR) AS funded_30d,
       CAST(count(funded_ts) AS DOUBLE) / count(*) AS rate
FROM loans_current
WHERE (lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%') AND pre_process_ts IS NOT NULL
GROUP BY 1, 2
