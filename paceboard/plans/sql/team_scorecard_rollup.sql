SELECT lower(rtrim(team)) AS team, count(*) AS agents,
       CAST(sum(net_web_leads) AS BIGINT) AS net_web_leads, CAST(sum(net_router_leads) AS BIGINT) AS net_router_leads,
       CAST(sum(appraisals_week) AS BIGINT) AS appraisals_week, CAST(sum(outbounds) AS BIGINT) AS outbounds,
       CAST(sum(talk_hours) AS DECIMAL(20, 1)) AS talk_hours, CAST(sum(funded_month) AS BIGINT) AS funded_month,
       CAST(sum(appraisals_month) AS BIGINT) AS appraisals_month, max(headcount) AS headcount,
       count(*) FILTER (WHERE funded_points = 2) + count(*) FILTER (WHERE appraisal_month_points = 2)
         + count(*) FILTER (WHERE appraisal_week_points = 2) AS goal_grades,
       count(*) FILTER (WHERE funded_points IS NULL) + count(*) FILTER (WHERE appraisal_month_points IS NULL)
         + count(*) FILTER (WHERE appraisal_week_points IS NULL) AS ungraded
FROM (__SCORECARD__) s GROUP BY 1
