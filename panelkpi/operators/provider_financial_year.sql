-- needs: eligible_months
-- Per code and financial year over eligible months.
SELECT org_code, (CASE WHEN date < DATE '2024-04-01' THEN '2023-24' ELSE '2024-25' END) AS financial_year, count(*) AS months_reported,
       ((CASE WHEN (count(*)) > 0 THEN sign(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) * ((2 * abs(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) + (count(*))) // (2 * (count(*)))) END)::DOUBLE / 10) AS avg_4hr_pct, sum(att_type1) AS total_type1_att
FROM eligible_months GROUP BY org_code, 2
