-- needs: eligible_months
-- Per code with eligible months in both financial years: each year's rate and the change.
SELECT org_code, '2023-24' AS first_year, months_before, first_avg_4hr_pct, '2024-25' AS second_year, months_after,
       second_avg_4hr_pct, (CAST(round(second_avg_4hr_pct * 10) AS BIGINT) - CAST(round(first_avg_4hr_pct * 10) AS BIGINT))::DOUBLE / 10 AS change
FROM (SELECT org_code, count_if(date < DATE '2024-04-01') AS months_before, ((CASE WHEN (count_if(date < DATE '2024-04-01')) > 0 THEN sign(sum(CASE WHEN date < DATE '2024-04-01' THEN CAST(round(type1_4hr_pct * 10) AS BIGINT) END)) * ((2 * abs(sum(CASE WHEN date < DATE '2024-04-01' THEN CAST(round(type1_4hr_pct * 10) AS BIGINT) END)) + (count_if(date < DATE '2024-04-01'))) // (2 * (count_if(date < DATE '2024-04-01')))) END)::DOUBLE / 10) AS first_avg_4hr_pct,
             count_if(date >= DATE '2024-04-01') AS months_after, ((CASE WHEN (count_if(date >= DATE '2024-04-01')) > 0 THEN sign(sum(CASE WHEN date >= DATE '2024-04-01' THEN CAST(round(type1_4hr_pct * 10) AS BIGINT) END)) * ((2 * abs(sum(CASE WHEN date >= DATE '2024-04-01' THEN CAST(round(type1_4hr_pct * 10) AS BIGINT) END)) + (count_if(date >= DATE '2024-04-01'))) // (2 * (count_if(date >= DATE '2024-04-01')))) END)::DOUBLE / 10) AS second_avg_4hr_pct
      FROM eligible_months GROUP BY org_code) AS y
WHERE months_before > 0 AND months_after > 0
