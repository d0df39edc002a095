WITH days AS (
  SELECT extension, call_date FROM phone_snapshots UNION SELECT extension, call_date FROM talk_daily
)
SELECT a.employee_code, d.call_date, d.extension,
       (SELECT max(outbound_count) FROM phone_snapshots s WHERE s.extension = d.extension AND s.call_date = d.call_date) AS outbounds,
       (SELECT max(talk_seconds) FROM talk_daily t WHERE t.extension = d.extension AND t.call_date = d.call_date) AS talk_seconds
FROM agents a JOIN days d ON d.extension = a.extension
WHERE a.active AND a.refi_scope
