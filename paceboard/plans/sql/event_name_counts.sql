SELECT activity_date, lower(trim(event_name)) AS event_key,
       CASE WHEN channel IS NULL THEN 'none' WHEN lower(rtrim(channel)) = 'web' THEN 'web' ELSE 'other' END
         AS channel_class,
       count(*) AS events, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT upper(rtrim(employee_code))) AS agents
FROM activity GROUP BY 1, 2, 3
