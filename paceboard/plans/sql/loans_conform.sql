-- Every loans row with key-form code, program class and validation flags.
SELECT l.loan_id, upper(rtrim(l.employee_code)) AS employee_code, l.program, l.application_ts,
       l.pre_process_ts, l.in_process_ts, l.appraisal_ts, l.approved_ts, l.funded_ts, l.denied_ts,
       l.withdrawn_ts, l.rescinded_ts, l.updated_ts,
       CASE WHEN lower(l.program) LIKE '%yr co%' OR lower(l.program) LIKE '%yr rt%' THEN 'core'
            WHEN l.program IS NOT NULL THEN 'other' END AS program_class,
       a.employee_code IS NOT NULL AS known_agent,
       coalesce(l.funded_ts < l.approved_ts OR l.funded_ts < l.application_ts, false) AS out_of_order,
       l.loan_id IS NOT NULL AS has_loan_id
FROM loans l LEFT JOIN agents a ON a.employee_code = upper(rtrim(l.employee_code))
