SELECT employee_code, division, reason FROM (
  SELECT employee_code, division,
    CASE WHEN NOT active THEN 'inactive'
         WHEN NOT refi_scope THEN 'outside refi plus'
         WHEN lower(division) LIKE '%avp%' THEN 'avp division'
         WHEN lower(division) LIKE '%rookie%' THEN 'rookie division' END AS reason
  FROM agents) x
WHERE reason IS NOT NULL
