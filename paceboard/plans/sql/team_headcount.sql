-- Distinct active Plus agents per team with a web lead or router call since 2026-01-19 00:00.
SELECT lower(rtrim(a.team)) AS team, CAST(count(DISTINCT a.user_id) AS BIGINT) AS headcount
FROM agents a
WHERE a.active AND a.plus_scope AND EXISTS (
  SELECT 1 FROM activity e
  WHERE e.user_id = a.user_id AND lower(rtrim(e.event_name)) IN ('router call', 'web lead')
    AND e.event_ts >= TIMESTAMP '2026-01-19 00:00:00')
GROUP BY 1
