SELECT lower(rtrim(m.division)) AS division, count(*) AS agents,
       CAST(sum(m.funded_month) AS BIGINT) AS funded_month, CAST(sum(m.appraisals_month) AS BIGINT) AS appraisals_month,
       count(*) FILTER (WHERE g.funded_points = 2) AS at_goal,
       count(*) FILTER (WHERE g.funded_points = 1) AS at_expectation,
       count(*) FILTER (WHERE g.funded_points = 0) AS at_minimum,
       count(*) FILTER (WHERE g.funded_points = -1) AS below_minimum,
       count(*) FILTER (WHERE g.funded_points IS NULL) AS ungraded
FROM (__MTD__) m LEFT JOIN (__TIER_FUNDED__) g ON g.employee_code = m.employee_code
GROUP BY 1
