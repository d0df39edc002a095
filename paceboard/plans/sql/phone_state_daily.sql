WITH d AS (
  SELECT extension, call_date,
         CAST(coalesce(sum(seconds) FILTER (WHERE lower(trim(state)) = 'talk'), 0) AS BIGINT) AS talk_seconds,
         CAST(coalesce(sum(seconds) FILTER (WHERE lower(trim(state)) = 'idle'), 0) AS BIGINT) AS idle_seconds,
         CAST(coalesce(sum(seconds) FILTER (WHERE lower(trim(state)) = 'wrap'), 0) AS BIGINT) AS wrap_seconds,
         CAST(coalesce(sum(seconds) FILTER (WHERE lower(trim(state)) = 'hold'), 0) AS BIGINT) AS hold_seconds
  FROM agent_states GROUP BY 1, 2
)
SELECT *,
  CASE WHEN talk_seconds + idle_seconds + wrap_seconds + hold_seconds > 0
       THEN CAST(talk_seconds AS DOUBLE) / (talk_seconds + idle_seconds + wrap_seconds + hold_seconds) END AS talk_share,
  CASE WHEN talk_seconds + idle_seconds + wrap_seconds + hold_seconds > 0
       THEN CAST(idle_seconds AS DOUBLE) / (talk_seconds + idle_seconds + wrap_seconds + hold_seconds) END AS idle_share,
  CASE WHEN talk_seconds + idle_seconds + wrap_seconds + hold_seconds > 0
       THEN CAST(wrap_seconds AS DOUBLE) / (talk_seconds + idle_seconds + wrap_seconds + hold_seconds) END AS wrap_share,
  CASE WHEN talk_seconds + idle_seconds + wrap_seconds + hold_seconds > 0
       THEN CAST(hold_seconds AS DOUBLE) / (talk_seconds + idle_seconds + wrap_seconds + hold_seconds) END AS hold_share
FROM d
