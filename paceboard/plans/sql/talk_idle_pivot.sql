SELECT extension, call_date,
       CAST(sum(seconds) FILTER (WHERE lower(trim(state)) = 'talk') AS BIGINT) AS talk_seconds,
       CAST(sum(seconds) FILTER (WHERE lower(trim(state)) = 'idle') AS BIGINT) AS idle_seconds
FROM agent_states GROUP BY extension, call_date
