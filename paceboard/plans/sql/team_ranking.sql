WITH t AS (
  SELECT lower(rtrim(team)) AS team,
         CAST(sum(coalesce(funded_points, 0) + coalesce(appraisal_month_points, 0) + coalesce(appraisal_week_points, 0)) AS BIGINT) AS points,
         max(headcount) AS headcount
  FROM (__SCORECARD__) s GROUP BY 1
), p AS (
  SELECT *, CASE WHEN headcount <> 0 THEN CAST(points AS DOUBLE) / headcount END AS points_per_head FROM t
)
SELECT team, points, headcount, points_per_head,
       CAST(1 + (SELECT count(*) FROM p q WHERE q.points_per_head > p.points_per_head)
              + CASE WHEN p.points_per_head IS NULL THEN (SELECT count(*) FROM p q WHERE q.points_per_head IS NOT NULL) ELSE 0 END
            AS INTEGER) AS rank
FROM p
