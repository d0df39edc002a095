-- The scorecard of 2026-01-22 on the tables as they are, and on each loan's latest version and each event once.
WITH reported AS (
  SELECT employee_code, unnest(['net_web_leads', 'net_router_leads', 'credit_pulls', 'pitches', 'appraisals_week', 'opt_outs', 'open_loans',
      'appraisals_month', 'funded_month', 'preip_cohort', 'funded_since', 'funded_points', 'appraisal_month_points', 'appraisal_week_points']) AS measure,
    unnest([net_web_leads, net_router_leads, credit_pulls, pitches, appraisals_week, opt_outs, open_loans,
      appraisals_month, funded_month, preip_cohort, funded_since, funded_points, appraisal_month_points, appraisal_week_points]) AS value
  FROM (__SCORECARD__) card
), clean AS (
  SELECT employee_code, unnest(['net_web_leads', 'net_router_leads', 'credit_pulls', 'pitches', 'appraisals_week', 'opt_outs', 'open_loans',
      'appraisals_month', 'funded_month', 'preip_cohort', 'funded_since', 'funded_points', 'appraisal_month_points', 'appraisal_week_points']) AS measure,
    unnest([net_web_leads, net_router_leads, credit_pulls, pitches, appraisals_week, opt_outs, open_loans,
      appraisals_month, funded_month, preip_cohort, funded_since, funded_points, appraisal_month_points, appraisal_week_points]) AS value
  FROM (
    WITH loans AS (
      SELECT * EXCLUDE (versions) FROM loans_current UNION ALL SELECT DISTINCT * FROM loans WHERE loan_id IS NULL
    ), activity AS (
      SELECT min(event_id) AS event_id, employee_code, user_id, activity_date, event_ts, event_name, channel, min(recorded_ts) AS recorded_ts
      FROM activity GROUP BY ALL
    ) __SCORECARD__) card
)
SELECT employee_code, measure, CAST(reported.value AS BIGINT) AS reported, CAST(clean.value AS BIGINT) AS clean
FROM reported JOIN clean USING (employee_code, measure) WHERE reported.value IS DISTINCT FROM clean.value
