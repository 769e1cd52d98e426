-- needs: national_monthly
-- Financial-year comparison of national activity.
SELECT (CASE WHEN date < DATE '2024-04-01' THEN '2023-24' ELSE '2024-25' END) AS financial_year, (CASE WHEN (count(*)) > 0 THEN sign(sum(total_attendances)) * ((2 * abs(sum(total_attendances)) + (count(*))) // (2 * (count(*)))) END) AS avg_monthly_att,
       ((CASE WHEN (count(national_4hr_pct)) > 0 THEN sign(sum(CAST(round(national_4hr_pct * 10) AS BIGINT))) * ((2 * abs(sum(CAST(round(national_4hr_pct * 10) AS BIGINT))) + (count(national_4hr_pct))) // (2 * (count(national_4hr_pct)))) END)::DOUBLE / 10) AS avg_4hr_pct,
       sum(wait_12hr_plus_dta) AS total_12hr_waits, sum(total_emerg_adm) AS total_emerg_adm
FROM national_monthly GROUP BY 1 ORDER BY 1
