-- needs: provider_sums, latest_names
-- Providers with a rate, ranked by exact mean rate, ties by code, NULL code last.
SELECT CAST(row_number() OVER (ORDER BY s.sum_tenths::DOUBLE / s.months DESC, s.org_code ASC NULLS LAST) AS INTEGER) AS rank,
       s.org_code, n.org_name, s.sum_tenths::DOUBLE / s.months / 10 AS mean_4hr, s.mean_att, s.months
FROM provider_sums s LEFT JOIN latest_names n ON s.org_code IS NOT DISTINCT FROM n.org_code
WHERE s.months > 0
