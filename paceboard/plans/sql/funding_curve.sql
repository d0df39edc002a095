WITH seen AS (
  SELECT CASE WHEN lower(program) LIKE '%yr co%' OR lower(program) LIKE '%yr rt%' THEN 'core' WHEN program IS NOT NULL THEN 'other' END AS program_class,
         application_ts, CASE WHEN funded_ts < TIMESTAMP '2026-02-01' THEN funded_ts END AS funded_ts,
         (SELECT min(t) FROM (VALUES (denied_ts), (withdrawn_ts), (rescinded_ts)) exits(t) WHERE t < TIMESTAMP '2026-02-01') AS exit_ts
  FROM loans_current WHERE application_ts < TIMESTAMP '2026-02-01'
), ends AS (
  SELECT program_class, funded_ts IS NOT NULL AS funded, funded_ts IS NULL AND exit_ts IS NOT NULL AS exited,
         greatest(0, date_sub('day', application_ts, coalesce(funded_ts, exit_ts, TIMESTAMP '2026-02-01'))) AS day
  FROM seen
), days AS (
  SELECT program_class, CAST(unnest(range(0, max(day) + 1)) AS INT) AS day FROM ends GROUP BY program_class
), counts AS (
  SELECT d.program_class, d.day, count(*) AS at_risk, count(*) FILTER (WHERE e.day = d.day AND funded) AS funded,
         count(*) FILTER (WHERE e.day = d.day AND exited) AS exited
  FROM days d JOIN ends e ON e.program_class IS NOT DISTINCT FROM d.program_class AND e.day >= d.day GROUP BY ALL
), opened AS (
  SELECT *, coalesce(product(1 - (funded + exited) / at_risk) OVER (PARTITION BY program_class ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS still_open
  FROM counts
)
SELECT program_class, day, at_risk, funded, exited, sum(still_open * funded / at_risk) OVER (PARTITION BY program_class ORDER BY day) AS funded_share FROM opened
