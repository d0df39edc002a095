-- November 2025 to January 2026, and the twelve weeks from 2025-11-03 on that lie wholly in them.
WITH plus AS (
  SELECT employee_code, lower(rtrim(division)) AS division FROM agents WHERE active AND plus_scope
), core AS (
  SELECT upper(rtrim(employee_code)) AS code, funded_ts, appraisal_ts FROM loans WHERE lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%'
), orders AS (
  SELECT upper(rtrim(employee_code)) AS code, activity_date FROM activity WHERE lower(rtrim(event_name)) IN ('appraisal order', 'initial scrub cleared')
), months AS (
  SELECT division, (SELECT count(*) FROM core WHERE code = employee_code AND date_trunc('month', funded_ts) = m) AS funded,
         (SELECT count(*) FROM core WHERE code = employee_code AND date_trunc('month', appraisal_ts) = m) AS appraisals
  FROM plus, (VALUES (DATE '2025-11-01'), (DATE '2025-12-01'), (DATE '2026-01-01')) t(m)
), weeks AS (
  SELECT division, (SELECT count(*) FROM orders WHERE code = employee_code AND date_trunc('week', activity_date) = w) AS appraisals
  FROM plus, range(DATE '2025-11-03', DATE '2026-01-20', INTERVAL 7 DAY) t(w)
), tiers AS (SELECT * FROM (VALUES ('Minimum', 80), ('Expectation', 50), ('Goal', 20)) t(tier, share))
SELECT division, tier,
  CAST((SELECT max(a.funded) FROM months a WHERE a.division = d.division AND
     (SELECT 100 * count(*) FILTER (WHERE b.funded >= a.funded) >= share * count(*) FROM months b WHERE b.division = d.division)) AS INT) AS funded_month,
  CAST((SELECT max(a.appraisals) FROM months a WHERE a.division = d.division AND
     (SELECT 100 * count(*) FILTER (WHERE b.appraisals >= a.appraisals) >= share * count(*) FROM months b WHERE b.division = d.division)) AS INT) AS appraisal_month,
  CAST((SELECT max(a.appraisals) FROM weeks a WHERE a.division = d.division AND
     (SELECT 100 * count(*) FILTER (WHERE b.appraisals >= a.appraisals) >= share * count(*) FROM weeks b WHERE b.division = d.division)) AS INT) AS appraisal_week
FROM (SELECT DISTINCT division FROM plus) d, tiers
