-- needs: monthly_panel, national_monthly, provider_sums, provider_ranking
-- The six quoted headline figures.
SELECT 'rows' AS metric, count(*)::DOUBLE AS value FROM monthly_panel
UNION ALL SELECT 'providers', count(DISTINCT org_code)::DOUBLE FROM monthly_panel
UNION ALL SELECT 'nat_4hr', ((CASE WHEN (count(national_4hr_pct)) > 0 THEN sign(10 * sum(CAST(round(national_4hr_pct * 10) AS BIGINT))) * ((2 * abs(10 * sum(CAST(round(national_4hr_pct * 10) AS BIGINT))) + (count(national_4hr_pct))) // (2 * (count(national_4hr_pct)))) END)::DOUBLE / 100) FROM national_monthly
UNION ALL SELECT 'focus_4hr', (SELECT ((CASE WHEN (months) > 0 THEN sign(10 * sum_tenths) * ((2 * abs(10 * sum_tenths) + (months)) // (2 * (months))) END)::DOUBLE / 100) FROM provider_sums WHERE months > 0 AND org_code = 'T00000')
UNION ALL SELECT 'focus_rank', (SELECT rank::DOUBLE FROM provider_ranking WHERE org_code = 'T00000')
UNION ALL SELECT 'ranked_orgs', count(*)::DOUBLE FROM provider_ranking
