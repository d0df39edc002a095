-- Latest version per loan number; conflicting latest versions and null ids are left out.
WITH d AS (SELECT DISTINCT * FROM loans WHERE loan_id IS NOT NULL),
v AS (SELECT loan_id, count(*) AS versions, max(updated_ts) AS latest FROM d GROUP BY loan_id),
top AS (SELECT d.* FROM d JOIN v ON d.loan_id = v.loan_id AND d.updated_ts = v.latest),
single AS (SELECT loan_id FROM top GROUP BY loan_id HAVING count(*) = 1)
SELECT top.*, v.versions FROM top JOIN single USING (loan_id) JOIN v USING (loan_id)
