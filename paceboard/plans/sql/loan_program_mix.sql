SELECT program,
       CASE WHEN lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%' THEN 'core'
            WHEN program IS NOT NULL THEN 'other' END AS program_class,
       count(*) AS rows, count(DISTINCT loan_id) AS loans, count(funded_ts) AS funded_rows
FROM loans GROUP BY program
