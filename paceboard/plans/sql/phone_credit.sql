-- Every snapshot against every test; a test settles it when exactly one agent meets it.
WITH forms AS (
  SELECT 's' AS side, agent_name AS raw FROM phone_snapshots UNION SELECT 'a', agent_name FROM agents
), named AS (
  SELECT DISTINCT raw, trim(regexp_replace(lower(CASE WHEN contains(raw, ',')
    THEN substr(raw, instr(raw, ',') + 1) || ' ' || substr(raw, 1, instr(raw, ',') - 1) ELSE raw END), ' +', ' ', 'g'), ' ') AS name FROM forms
), a AS (
  SELECT employee_code, extension, name FROM agents LEFT JOIN named ON raw = agent_name
), s AS (
  SELECT p.*, name FROM phone_snapshots p LEFT JOIN named ON raw = agent_name
), credited AS (
  SELECT s.*, coalesce(
    (SELECT min(employee_code) FROM a WHERE a.extension = s.extension AND a.name = s.name HAVING count(*) = 1),
    (SELECT min(employee_code) FROM a WHERE a.name = s.name HAVING count(*) = 1),
    (SELECT min(employee_code) FROM a WHERE a.extension = s.extension HAVING count(*) = 1)) AS employee_code
  FROM s
)
SELECT employee_code, extension, call_date, max(outbound_count) AS outbounds, count(*) AS snapshots
FROM credited GROUP BY ALL
