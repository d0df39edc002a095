-- Weeks from 2025-09-29 to 2026-01-26 below the mean of the four weeks before.
WITH h AS (__WEEKLY_HISTORY__),
f AS (
  SELECT upper(rtrim(employee_code)) AS employee_code, CAST(date_trunc('week', funded_ts) AS DATE) AS week_start
  FROM loans WHERE lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%'
), m AS (
  SELECT employee_code, week_start, 'appraisals' AS measure, appraisals_week AS value FROM h
  UNION ALL
  SELECT h.employee_code, h.week_start, 'fundings', count(f.week_start)
  FROM h LEFT JOIN f ON f.employee_code = h.employee_code AND f.week_start = h.week_start GROUP BY 1, 2
), compared AS (
  SELECT now.employee_code, now.week_start, now.measure, now.value, sum(past.value) / 4.0 AS trailing_average
  FROM m now JOIN m past ON past.employee_code = now.employee_code AND past.measure = now.measure
    AND past.week_start < now.week_start AND past.week_start >= now.week_start - 28
  WHERE now.week_start >= DATE '2025-09-29' GROUP BY ALL
)
SELECT * FROM compared WHERE value < trailing_average
