-- needs: provider_sums
-- Per code: unrounded mean rate, mean attendances and rated months.
SELECT org_code, sum_tenths::DOUBLE / months / 10 AS mean_4hr, mean_att, months FROM provider_sums WHERE months > 0
