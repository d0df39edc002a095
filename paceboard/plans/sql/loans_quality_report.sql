SELECT * FROM (VALUES
  ('null loan_id', (SELECT count(*) FROM loans WHERE loan_id IS NULL)),
  ('null employee_code', (SELECT count(*) FROM loans WHERE employee_code IS NULL)),
  ('null program', (SELECT count(*) FROM loans WHERE program IS NULL)),
  ('null application_ts', (SELECT count(*) FROM loans WHERE application_ts IS NULL)),
  ('unknown employee_code', (SELECT count(*) FROM loans WHERE employee_code IS NOT NULL
      AND upper(rtrim(employee_code)) NOT IN (SELECT employee_code FROM agents))),
  ('funded before approved', (SELECT count(*) FROM loans WHERE funded_ts < approved_ts)),
  ('repeated rows', (SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans))),
  ('repeated loan_id', (SELECT count(*) FROM (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL
      GROUP BY loan_id HAVING count(*) > 1))),
  ('shared application time', (SELECT count(*) FROM (
      SELECT upper(rtrim(employee_code)), application_ts FROM loans
      WHERE employee_code IS NOT NULL AND application_ts IS NOT NULL AND loan_id IS NOT NULL
      GROUP BY 1, 2 HAVING count(DISTINCT loan_id) > 1)))
) AS v("check", rows)
