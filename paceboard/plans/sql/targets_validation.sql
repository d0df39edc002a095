SELECT division, tier, funded_month, appraisal_month, appraisal_week,
  CASE WHEN lower(rtrim(tier)) NOT IN ('minimum', 'expectation', 'goal') THEN 'unknown tier'
       WHEN count(*) OVER (PARTITION BY lower(rtrim(division)), lower(rtrim(tier))) > 1 THEN 'duplicate tier'
       WHEN funded_month IS NULL OR appraisal_month IS NULL OR appraisal_week IS NULL THEN 'missing target'
  END AS problem
FROM targets
