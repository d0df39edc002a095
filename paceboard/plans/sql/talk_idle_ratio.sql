SELECT extension, CAST(date_trunc('week', call_date) AS DATE) AS week_start,
       CAST(coalesce(sum(talk_seconds), 0) AS BIGINT) AS talk_seconds,
       CAST(coalesce(sum(idle_seconds), 0) AS BIGINT) AS idle_seconds,
       CASE WHEN coalesce(sum(talk_seconds), 0) + coalesce(sum(idle_seconds), 0) > 0
            THEN CAST(coalesce(sum(talk_seconds), 0) AS DOUBLE)
                 / (coalesce(sum(talk_seconds), 0) + coalesce(sum(idle_seconds), 0)) END AS talk_share
FROM (__TALK_IDLE_PIVOT__) p GROUP BY 1, 2
