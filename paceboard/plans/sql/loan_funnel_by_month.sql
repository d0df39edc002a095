SELECT CAST(date_trunc('month', application_ts) AS DATE) AS month,
       CASE WHEN lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%' THEN 'core'
            WHEN program IS NOT NULL THEN 'other' END AS program_class,
       count(*) AS applied, count(pre_process_ts) AS pre_process, count(in_process_ts) AS in_process,
       count(appraisal_ts) AS appraisal, count(approved_ts) AS approved, count(funded_ts) AS funded,
       count(*) FILTER (WHERE denied_ts IS NOT NULL OR withdrawn_ts IS NOT NULL OR rescinded_ts IS NOT NULL) AS exited
FROM loans_current GROUP BY 1, 2
