SELECT upper(rtrim(employee_code)) AS employee_code, CAST(date_trunc('month', approved_ts) AS DATE) AS month,
       count(*) AS approved,
       count(*) FILTER (WHERE coalesce(rescinded_ts, withdrawn_ts) > approved_ts) AS opt_outs,
       CAST(count(*) FILTER (WHERE coalesce(rescinded_ts, withdrawn_ts) > approved_ts) AS DOUBLE) / count(*) AS rate
FROM loans_current
WHERE (lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%') AND approved_ts IS NOT NULL
GROUP BY 1, 2
