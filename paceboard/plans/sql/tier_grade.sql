-- Best tier reached per agent: the metric graded against every prorated tier of its division.
SELECT employee_code, _target AS __PREFIX___target, _points AS __PREFIX___points, _tier AS __PREFIX___tier
FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_code ORDER BY _points DESC, _target DESC, _tier ASC) AS rn
  FROM (
    SELECT m.employee_code, p.tier AS _tier, p.__TARGET__ AS _target,
           CASE WHEN lower(rtrim(p.tier)) = 'goal' AND m.__ACTUAL__ >= p.__TARGET__ THEN 2
                WHEN lower(rtrim(p.tier)) = 'expectation' AND m.__ACTUAL__ >= p.__TARGET__ THEN 1
                WHEN lower(rtrim(p.tier)) = 'minimum' AND m.__ACTUAL__ >= p.__TARGET__ THEN 0
                WHEN lower(rtrim(p.tier)) = 'minimum' AND m.__ACTUAL__ < p.__TARGET__ THEN -1 END AS _points
    FROM (__METRICS__) m JOIN (__PRORATED__) p ON lower(rtrim(p.division)) = lower(rtrim(m.division))
  ) pairs WHERE _points IS NOT NULL
) ranked WHERE rn = 1
