-- needs: regional_rows
-- Regional performance per financial year.
SELECT parent_org AS region, (CASE WHEN date < DATE '2024-04-01' THEN '2023-24' ELSE '2024-25' END) AS financial_year, ((CASE WHEN (count(*)) > 0 THEN sign(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) * ((2 * abs(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) + (count(*))) // (2 * (count(*)))) END)::DOUBLE / 10) AS avg_4hr_pct, ((CASE WHEN (10000) > 0 THEN sign(sum(total_attendances)) * ((2 * abs(sum(total_attendances)) + (10000)) // (2 * (10000))) END)::DOUBLE / 100) AS total_att_millions, count(DISTINCT org_code) AS num_trusts
FROM regional_rows GROUP BY parent_org, 2
