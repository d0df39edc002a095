-- Every receiver's possible places are listed, far more than needed, and filled in order.
WITH held AS (
  SELECT loan_id, upper(rtrim(employee_code)) AS employee_code FROM loans_current
  WHERE in_process_ts IS NOT NULL AND coalesce(denied_ts, funded_ts, withdrawn_ts, rescinded_ts) IS NULL
), waiting AS (
  SELECT loan_id, employee_code, lower(rtrim(division)) AS division,
         row_number() OVER (PARTITION BY lower(rtrim(division)) ORDER BY loan_id) AS place
  FROM held JOIN agents USING (employee_code) WHERE NOT active
), receivers AS (
  SELECT a.employee_code, lower(rtrim(a.division)) AS division, (SELECT count(*) FROM held h WHERE h.employee_code = a.employee_code) AS load
  FROM agents a WHERE active AND division IS NOT NULL
), chances AS (
  SELECT r.employee_code, r.division, unnest(range(load + 1, load + 1 + (SELECT count(*) FROM waiting w WHERE w.division = r.division))) AS open_loans FROM receivers r
), places AS (
  SELECT *, row_number() OVER (PARTITION BY division ORDER BY open_loans, employee_code) AS place FROM chances
)
SELECT w.loan_id, w.employee_code AS from_employee_code, p.employee_code AS to_employee_code, p.open_loans AS to_open_loans
FROM waiting w LEFT JOIN places p ON p.division = w.division AND p.place = w.place
