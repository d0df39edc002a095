WITH e AS (
  SELECT upper(rtrim(employee_code)) AS employee_code, CAST(date_trunc('week', event_ts) AS DATE) AS week_start,
         event_ts, recorded_ts FROM activity
)
SELECT employee_code, week_start,
       count(*) FILTER (WHERE recorded_ts >= CAST(week_start + 7 AS TIMESTAMP)) AS late_events,
       count(*) AS events,
       max(epoch_us(recorded_ts) - epoch_us(event_ts)) FILTER (WHERE recorded_ts >= CAST(week_start + 7 AS TIMESTAMP))
         / 3600000000.0 AS max_delay_hours
FROM e GROUP BY 1, 2
HAVING count(*) FILTER (WHERE recorded_ts >= CAST(week_start + 7 AS TIMESTAMP)) > 0
