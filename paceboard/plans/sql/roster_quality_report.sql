WITH shared AS (
  SELECT count(*) AS n FROM agents a WHERE a.extension IS NOT NULL
    AND (SELECT count(*) FROM agents b WHERE b.extension = a.extension) > 1
)
SELECT * FROM (VALUES
  ('repeated rows', (SELECT count(*) FROM roster) - (SELECT count(*) FROM (SELECT DISTINCT * FROM roster))),
  ('conflicting codes', (SELECT count(DISTINCT upper(rtrim(employee_code))) FROM roster)
                        - (SELECT count(*) FROM agents)),
  ('null last name', (SELECT count(*) FROM agents WHERE last_name IS NULL)),
  ('null team', (SELECT count(*) FROM agents WHERE team IS NULL)),
  ('null division', (SELECT count(*) FROM agents WHERE division IS NULL)),
  ('null extension', (SELECT count(*) FROM agents WHERE extension IS NULL)),
  ('shared extension', (SELECT n FROM shared)),
  ('division without targets', (SELECT count(*) FROM agents a WHERE a.plus_scope AND NOT EXISTS (
      SELECT 1 FROM targets t WHERE lower(rtrim(t.division)) = lower(rtrim(a.division)))))
) AS v("check", rows)
