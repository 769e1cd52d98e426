-- needs: monthly_panel
-- Per month: rows, providers, rated providers and non-submission-like rows.
SELECT date, count(*) AS rows, count(DISTINCT org_code) AS providers,
       count(DISTINCT CASE WHEN type1_4hr_pct IS NOT NULL THEN org_code END) AS rated_providers,
       count_if((att_type1 > 500 AND over4hr_type1 = 0)) AS zero_breach_rows
FROM monthly_panel GROUP BY date
