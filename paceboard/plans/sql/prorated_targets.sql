-- Targets scaled to the elapsed month (0.68) and week (0.571428) as of 2026-01-22.
SELECT division, tier,
       CAST(funded_month * 0.68 AS DECIMAL(14, 2)) AS funded_target,
       CAST(appraisal_month * 0.68 AS DECIMAL(14, 2)) AS appraisal_month_target,
       CAST(appraisal_week * 0.571428 AS DECIMAL(18, 6)) AS appraisal_week_target
FROM targets
