SELECT upper(rtrim(employee_code)) AS employee_code, count(*) AS events,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, count(DISTINCT user_id) AS user_ids
FROM activity
WHERE employee_code IS NOT NULL
  AND upper(rtrim(employee_code)) NOT IN (SELECT employee_code FROM agents)
GROUP BY 1
