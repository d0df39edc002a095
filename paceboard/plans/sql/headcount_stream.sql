SELECT lower(rtrim(a.team)) AS team, CAST(date_trunc('week', e.event_ts) AS DATE) AS week_start,
       count(DISTINCT a.user_id) AS headcount
FROM agents a JOIN activity e ON e.user_id = a.user_id
WHERE a.active AND a.plus_scope AND lower(rtrim(e.event_name)) IN ('router call', 'web lead')
GROUP BY 1, 2
