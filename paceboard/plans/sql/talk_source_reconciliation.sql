WITH u AS (SELECT extension, call_date, count(*) AS upstream_rows, max(talk_seconds) AS upstream_talk
           FROM talk_daily GROUP BY 1, 2),
s AS (SELECT extension, call_date, talk_seconds AS state_talk FROM (__TALK_IDLE_PIVOT__) p)
SELECT coalesce(u.extension, s.extension) AS extension, coalesce(u.call_date, s.call_date) AS call_date,
       coalesce(u.upstream_rows, 0) AS upstream_rows, u.upstream_talk, s.state_talk,
       u.upstream_talk - s.state_talk AS difference
FROM u FULL JOIN s ON u.extension = s.extension AND u.call_date = s.call_date
