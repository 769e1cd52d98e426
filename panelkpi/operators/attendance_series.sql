-- needs: national_monthly
-- Chart data: attendances per month.
SELECT date, total_attendances, total_attendances / 1e6 AS attendances_millions,
       CASE WHEN date < DATE '2024-04-01' THEN '2023-24' ELSE '2024-25' END AS financial_year,
       date = DATE '2024-04-01' AS fy_boundary
FROM national_monthly ORDER BY date
