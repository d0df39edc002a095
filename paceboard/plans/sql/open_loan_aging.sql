-- Open core loans by age bucket as of 2026-02-02; milestones at or after that midnight count as absent.
WITH s AS (
  SELECT upper(rtrim(employee_code)) AS employee_code, in_process_ts
  FROM loans_current
  WHERE (lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%')
    AND in_process_ts < TIMESTAMP '2026-02-02 00:00:00'
    AND NOT coalesce(denied_ts < TIMESTAMP '2026-02-02 00:00:00', false)
    AND NOT coalesce(funded_ts < TIMESTAMP '2026-02-02 00:00:00', false)
    AND NOT coalesce(withdrawn_ts < TIMESTAMP '2026-02-02 00:00:00', false)
    AND NOT coalesce(rescinded_ts < TIMESTAMP '2026-02-02 00:00:00', false)
), a AS (
  SELECT *, DATE '2026-02-02' - CAST(in_process_ts AS DATE) AS age FROM s
)
SELECT employee_code,
       CASE WHEN age <= 14 THEN '0-14' WHEN age <= 30 THEN '15-30' WHEN age <= 60 THEN '31-60' ELSE '61+' END AS bucket,
       count(*) AS loans, min(in_process_ts) AS oldest_in_process_ts
FROM a GROUP BY 1, 2
