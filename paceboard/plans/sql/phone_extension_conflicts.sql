WITH e AS (
  SELECT extension FROM agents WHERE extension IS NOT NULL UNION SELECT extension FROM phone_snapshots
)
SELECT e.extension,
       (SELECT count(*) FROM agents a WHERE a.extension = e.extension) AS agents,
       (SELECT count(DISTINCT agent_name) FROM phone_snapshots s WHERE s.extension = e.extension) AS phone_names,
       (SELECT count(DISTINCT call_date) FROM phone_snapshots s WHERE s.extension = e.extension) AS days
FROM e
WHERE (SELECT count(*) FROM agents a WHERE a.extension = e.extension) <> 1
   OR (SELECT count(DISTINCT agent_name) FROM phone_snapshots s WHERE s.extension = e.extension) > 1
