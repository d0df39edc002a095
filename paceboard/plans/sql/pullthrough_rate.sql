SELECT coalesce(c.employee_code, o.employee_code) AS employee_code, c.preip_cohort, c.funded_since,
       CASE WHEN c.preip_cohort <> 0 THEN CAST(c.funded_since AS DOUBLE) / c.preip_cohort END AS rate,
       o.preip_cohort_other, o.funded_since_other,
       CASE WHEN o.preip_cohort_other <> 0 THEN CAST(o.funded_since_other AS DOUBLE) / o.preip_cohort_other END AS rate_other
FROM (__COHORT__) c FULL JOIN (__COHORT_OTHER__) o ON c.employee_code = o.employee_code
