-- Conformed agents: exact repeats count once; a key form carried by differing rows is dropped.
WITH distinct_rows AS (
  SELECT DISTINCT employee_code, user_id, first_name, last_name, division, team, active_code, extension
  FROM roster
), keyed AS (
  SELECT *, upper(rtrim(employee_code)) AS k FROM distinct_rows
), single AS (
  SELECT k FROM keyed GROUP BY k HAVING count(*) = 1
)
SELECT keyed.k AS employee_code, user_id, first_name, last_name, division, team, extension,
       coalesce(lower(rtrim(active_code)) = 'y', false) AS active,
       first_name || ' ' || last_name AS agent_name,
       coalesce(lower(division) LIKE '%plus%', false) AS plus_scope,
       coalesce(starts_with(lower(division), 'refi plus'), false) AS refi_scope
FROM keyed JOIN single ON keyed.k = single.k
