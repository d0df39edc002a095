-- Status of every loan as of 2026-02-02.
WITH s AS (
  SELECT loan_id, upper(rtrim(employee_code)) AS employee_code,
         CASE WHEN lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%' THEN 'core'
              WHEN program IS NOT NULL THEN 'other' END AS program_class,
         CASE WHEN rescinded_ts < TIMESTAMP '2026-02-02' THEN rescinded_ts END AS r,
         CASE WHEN withdrawn_ts < TIMESTAMP '2026-02-02' THEN withdrawn_ts END AS w,
         CASE WHEN denied_ts < TIMESTAMP '2026-02-02' THEN denied_ts END AS d,
         CASE WHEN funded_ts < TIMESTAMP '2026-02-02' THEN funded_ts END AS f,
         CASE WHEN approved_ts < TIMESTAMP '2026-02-02' THEN approved_ts END AS ap,
         CASE WHEN appraisal_ts < TIMESTAMP '2026-02-02' THEN appraisal_ts END AS ao,
         CASE WHEN in_process_ts < TIMESTAMP '2026-02-02' THEN in_process_ts END AS ip,
         CASE WHEN pre_process_ts < TIMESTAMP '2026-02-02' THEN pre_process_ts END AS pp,
         CASE WHEN application_ts < TIMESTAMP '2026-02-02' THEN application_ts END AS ap0
  FROM loans_current
)
SELECT loan_id, employee_code, program_class,
       CASE WHEN r IS NOT NULL THEN 'rescinded' WHEN w IS NOT NULL THEN 'withdrawn' WHEN d IS NOT NULL THEN 'denied'
            WHEN f IS NOT NULL THEN 'funded' WHEN ap IS NOT NULL THEN 'approved'
            WHEN ao IS NOT NULL THEN 'appraisal ordered' WHEN ip IS NOT NULL THEN 'in process'
            WHEN pp IS NOT NULL THEN 'pre-process' WHEN ap0 IS NOT NULL THEN 'applied' ELSE 'unknown' END AS status,
       coalesce(r, w, d, f, ap, ao, ip, pp, ap0) AS status_ts
FROM s
