-- needs: monthly_panel
-- Per code (NULL is one group): rows, rated rows, exact rate sum in tenths, mean attendances of rated rows.
SELECT org_code, count(*) AS rows, count(type1_4hr_pct) AS months,
       sum(CASE WHEN type1_4hr_pct IS NOT NULL THEN CAST(round(type1_4hr_pct * 10) AS BIGINT) END) AS sum_tenths,
       avg(CASE WHEN type1_4hr_pct IS NOT NULL THEN total_attendances END) AS mean_att
FROM monthly_panel GROUP BY org_code
