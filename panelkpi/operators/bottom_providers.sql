-- needs: provider_scorecard
-- The ten lowest-scoring providers.
SELECT * FROM provider_scorecard
ORDER BY avg_4hr_pct ASC, org_code ASC NULLS FIRST, org_name ASC NULLS FIRST, region ASC NULLS FIRST LIMIT 10
