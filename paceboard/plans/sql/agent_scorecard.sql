-- The scorecard as of 2026-01-22 with no excluded codes, assembled from the report parts.
SELECT w.agent_name, w.employee_code, w.division, w.team,
       w.net_web_leads, w.net_router_leads, w.credit_pulls, w.pitches, w.appraisals_week,
       coalesce(ph.outbounds, 0) AS outbounds,
       coalesce(ph.talk_hours, CAST(0 AS DECIMAL(10, 1))) AS talk_hours,
       coalesce(o.opt_outs, 0) AS opt_outs, coalesce(ol.open_loans, 0) AS open_loans,
       coalesce(m.appraisals_month, 0) AS appraisals_month, coalesce(m.funded_month, 0) AS funded_month,
       coalesce(h.headcount, 0) AS headcount,
       c.preip_cohort, c.funded_since, co.preip_cohort_other, co.funded_since_other,
       f.funded_target, f.funded_points, f.funded_tier,
       am.appraisal_month_target, am.appraisal_month_points, am.appraisal_month_tier,
       aw.appraisal_week_target, aw.appraisal_week_points, aw.appraisal_week_tier
FROM (__WEEKLY__) w
LEFT JOIN (
  SELECT employee_code, CAST(sum(outbounds) AS BIGINT) AS outbounds,
         CAST(round(CAST(sum(talk_seconds) AS DECIMAL(20, 0)) / 3600, 1) AS DECIMAL(10, 1)) AS talk_hours
  FROM (__PHONE_TOTALS__) t GROUP BY employee_code) ph ON ph.employee_code = w.employee_code
LEFT JOIN (__OPT_OUTS__) o ON o.employee_code = w.employee_code
LEFT JOIN (__OPEN_LOANS__) ol ON ol.employee_code = w.employee_code
LEFT JOIN (__MTD__) m ON m.employee_code = w.employee_code
LEFT JOIN (__HEADCOUNT__) h ON h.team = lower(rtrim(w.team))
LEFT JOIN (__COHORT__) c ON c.employee_code = w.employee_code
LEFT JOIN (__COHORT_OTHER__) co ON co.employee_code = w.employee_code
LEFT JOIN (__TIER_FUNDED__) f ON f.employee_code = w.employee_code
LEFT JOIN (__TIER_APPRAISAL_MONTH__) am ON am.employee_code = w.employee_code
LEFT JOIN (__TIER_APPRAISAL_WEEK__) aw ON aw.employee_code = w.employee_code
WHERE NOT coalesce(lower(w.division) LIKE '%avp%', false)
  AND NOT coalesce(lower(w.division) LIKE '%rookie%', false)
