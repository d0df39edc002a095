-- One row per phone name, extension and day: most outbounds, then most talk, then smallest code.
SELECT agent_name, employee_code, call_date, extension, outbounds, talk_seconds
FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_name, extension, call_date
                               ORDER BY outbounds DESC, talk_seconds DESC, employee_code ASC) AS rn
  FROM (__PHONE_DAILY__) d
) x WHERE rn = 1
