WITH d AS (SELECT lower(rtrim(division)) AS division, count(*) AS agents FROM agents WHERE plus_scope GROUP BY 1)
SELECT d.division, d.agents,
  EXISTS (SELECT 1 FROM targets t WHERE lower(rtrim(t.division)) = d.division AND lower(rtrim(t.tier)) = 'minimum') AS has_minimum,
  EXISTS (SELECT 1 FROM targets t WHERE lower(rtrim(t.division)) = d.division AND lower(rtrim(t.tier)) = 'expectation') AS has_expectation,
  EXISTS (SELECT 1 FROM targets t WHERE lower(rtrim(t.division)) = d.division AND lower(rtrim(t.tier)) = 'goal') AS has_goal
FROM d
