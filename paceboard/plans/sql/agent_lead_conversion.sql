WITH leads AS (
  SELECT DISTINCT event_id, upper(rtrim(employee_code)) AS employee_code, lower(rtrim(channel)) AS channel,
         CAST(date_trunc('month', event_ts) AS DATE) AS month,
         event_id IN (SELECT e.event_id FROM event_loans e JOIN loans_current l USING (loan_id) WHERE l.funded_ts IS NOT NULL) AS funded
  FROM activity WHERE lower(rtrim(event_name)) IN ('web lead', 'router call')
), rated AS (
  SELECT *, avg(CAST(funded AS INT)) OVER (PARTITION BY channel, month) AS rate FROM leads
)
SELECT employee_code, count(*) AS leads, count(*) FILTER (WHERE funded) AS funded, sum(rate) AS expected_funded,
       count(*) FILTER (WHERE funded) / nullif(sum(rate), 0) AS ratio
FROM rated GROUP BY employee_code
