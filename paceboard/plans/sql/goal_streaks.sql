-- Runs of met weeks from 2025-09-01 to 2026-01-26 against the full weekly Goal.
WITH h AS (__WEEKLY_HISTORY__),
g AS (
  SELECT a.employee_code, (SELECT max(t.appraisal_week) FROM targets t
       WHERE lower(rtrim(t.tier)) = 'goal' AND lower(rtrim(t.division)) = lower(rtrim(a.division))) AS goal
  FROM agents a WHERE a.active AND a.refi_scope
), met AS (
  SELECT h.employee_code, h.week_start,
         (DATE '2026-01-26' - h.week_start) // 7 AS back,
         row_number() OVER (PARTITION BY h.employee_code ORDER BY h.week_start) AS rn
  FROM h JOIN g ON g.employee_code = h.employee_code
  WHERE g.goal IS NOT NULL AND h.appraisals_week >= g.goal
), runs AS (
  SELECT employee_code, (week_start - DATE '2025-09-01') // 7 - rn AS island, count(*) AS len,
         max(week_start) AS last_week
  FROM met GROUP BY 1, 2
)
SELECT g.employee_code, CAST(g.goal AS INTEGER) AS goal,
       CASE WHEN g.goal IS NOT NULL THEN coalesce((SELECT count(*) FROM met WHERE met.employee_code = g.employee_code), 0) END AS weeks_met,
       CASE WHEN g.goal IS NOT NULL THEN coalesce((SELECT max(len) FROM runs WHERE runs.employee_code = g.employee_code), 0) END AS longest_streak,
       CASE WHEN g.goal IS NOT NULL THEN coalesce((SELECT max(len) FROM runs WHERE runs.employee_code = g.employee_code
                                                    AND runs.last_week = DATE '2026-01-26'), 0) END AS current_streak
FROM g
