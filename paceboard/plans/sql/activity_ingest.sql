SELECT DISTINCT event_id, employee_code, user_id, activity_date, event_ts, event_name, channel, recorded_ts,
       upper(rtrim(employee_code)) AS employee_key, lower(trim(event_name)) AS event_key,
       lower(trim(channel)) AS channel_key, CAST(event_ts AS DATE) AS event_day
FROM activity
