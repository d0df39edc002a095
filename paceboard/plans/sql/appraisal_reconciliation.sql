-- The week 2026-01-19 to 2026-01-21: appraisal events against core appraisal orders before 2026-01-22 00:00.
SELECT w.employee_code, w.appraisals_week AS appraisals_events,
       coalesce(l.n, 0) AS appraisals_loans, w.appraisals_week - coalesce(l.n, 0) AS difference
FROM (__WEEKLY__) w
LEFT JOIN (
  SELECT upper(rtrim(employee_code)) AS employee_code, count(*) AS n FROM loans
  WHERE (lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%')
    AND appraisal_ts >= TIMESTAMP '2026-01-19 00:00:00' AND appraisal_ts < TIMESTAMP '2026-01-22 00:00:00'
  GROUP BY 1) l ON l.employee_code = w.employee_code
