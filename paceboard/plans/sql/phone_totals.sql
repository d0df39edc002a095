-- Weekly phone totals per phone name and agent; hours rounded half up to one decimal.
SELECT agent_name, employee_code,
       CAST(sum(outbounds) AS BIGINT) AS outbounds, CAST(sum(talk_seconds) AS BIGINT) AS talk_seconds,
       CAST(round(CAST(sum(talk_seconds) AS DECIMAL(20, 0)) / 3600, 1) AS DECIMAL(10, 1)) AS talk_hours
FROM (__PHONE_DEDUP__) d
GROUP BY agent_name, employee_code
