SELECT loan_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loans d WHERE d.loan_id = l.loan_id)) AS distinct_rows,
       min(updated_ts) AS first_updated_ts, max(updated_ts) AS last_updated_ts,
       count(funded_ts) AS funded_rows, count(DISTINCT upper(rtrim(employee_code))) AS codes
FROM loans l WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
