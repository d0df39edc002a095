-- Grades of the weeks from 2025-09-01 to 2026-01-26, with the events known on Monday and with all.
WITH weeks AS (
  SELECT CAST(w AS DATE) AS week_start FROM generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2026-01-26', INTERVAL 7 DAY) AS t(w)
), counted AS (
  SELECT a.employee_code, a.division, w.week_start,
         count(e.event_id) FILTER (WHERE e.recorded_ts < CAST(w.week_start + 7 AS TIMESTAMP)) AS reported_appraisals,
         count(e.event_id) AS final_appraisals
  FROM agents a CROSS JOIN weeks w
  LEFT JOIN activity e ON upper(rtrim(e.employee_code)) = a.employee_code AND e.activity_date BETWEEN w.week_start AND w.week_start + 6
    AND lower(rtrim(e.event_name)) IN ('appraisal order', 'initial scrub cleared')
  WHERE a.active AND a.refi_scope GROUP BY ALL
), points AS (
  SELECT c.employee_code, c.week_start, c.reported_appraisals, c.final_appraisals,
         max(CASE WHEN tier = 'goal' AND reported_appraisals >= target THEN 2 WHEN tier = 'expectation' AND reported_appraisals >= target THEN 1
                  WHEN tier = 'minimum' AND reported_appraisals >= target THEN 0 WHEN tier = 'minimum' AND reported_appraisals < target THEN -1 END) AS reported_points,
         max(CASE WHEN tier = 'goal' AND final_appraisals >= target THEN 2 WHEN tier = 'expectation' AND final_appraisals >= target THEN 1
                  WHEN tier = 'minimum' AND final_appraisals >= target THEN 0 WHEN tier = 'minimum' AND final_appraisals < target THEN -1 END) AS final_points
  FROM counted c LEFT JOIN (SELECT lower(rtrim(division)) AS division, lower(rtrim(tier)) AS tier, appraisal_week AS target FROM targets) t
    ON t.division = lower(rtrim(c.division)) GROUP BY ALL
)
SELECT * FROM points WHERE reported_points IS DISTINCT FROM final_points
