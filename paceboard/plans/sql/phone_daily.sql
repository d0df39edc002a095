-- The week's (2026-01-19 to 2026-01-21) snapshots and talk rows attached to active Refi Plus agents.
SELECT s.agent_name, a.employee_code, s.call_date, s.extension,
       coalesce(s.outbound_count, 0) AS outbounds, coalesce(t.talk_seconds, 0) AS talk_seconds
FROM agents a
LEFT JOIN phone_snapshots s
  ON s.extension = a.extension AND s.call_date BETWEEN DATE '2026-01-19' AND DATE '2026-01-21'
LEFT JOIN talk_daily t ON t.extension = s.extension AND t.call_date = s.call_date
WHERE a.active AND a.refi_scope
