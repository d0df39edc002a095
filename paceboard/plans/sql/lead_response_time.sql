WITH e AS (
  SELECT upper(rtrim(employee_code)) AS code, event_ts, lower(rtrim(event_name)) AS n
  FROM activity WHERE employee_code IS NOT NULL
), leads AS (
  SELECT code, event_ts FROM e WHERE n IN ('web lead', 'router call')
), answered AS (
  SELECT l.code, l.event_ts,
         (SELECT min(p.event_ts) FROM e p WHERE p.code = l.code AND p.n = 'credit pull'
            AND p.event_ts >= l.event_ts AND p.event_ts < l.event_ts + INTERVAL 7 DAY) AS pull_ts
  FROM leads l
)
SELECT code AS employee_code, CAST(date_trunc('week', event_ts) AS DATE) AS week_start,
       count(*) AS leads, count(pull_ts) AS answered,
       median((epoch_us(pull_ts) - epoch_us(event_ts)) / 60000000.0) AS median_minutes
FROM answered GROUP BY 1, 2
