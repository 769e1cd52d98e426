-- needs: provider_scorecard
-- The ten highest-scoring providers.
SELECT org_code, org_name, region, months_reported, avg_4hr_pct, total_type1_att FROM provider_scorecard
ORDER BY avg_4hr_pct DESC, org_code ASC NULLS FIRST, org_name ASC NULLS FIRST, region ASC NULLS FIRST LIMIT 10
