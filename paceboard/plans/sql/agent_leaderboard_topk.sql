-- Top 10 agents per division by month-to-date core fundings, as of 2026-01-22.
SELECT division, CAST(rank AS INTEGER) AS rank, employee_code, agent_name, funded_month, appraisals_month FROM (
  SELECT lower(rtrim(division)) AS division, employee_code, agent_name, funded_month, appraisals_month,
         row_number() OVER (PARTITION BY lower(rtrim(division))
                            ORDER BY funded_month DESC, appraisals_month DESC, employee_code ASC) AS rank
  FROM (__MTD__) m
) r WHERE rank <= 10
