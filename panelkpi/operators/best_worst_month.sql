-- needs: national_monthly
-- Highest and lowest national rate and the earliest month with each.
SELECT (SELECT date FROM national_monthly WHERE national_4hr_pct IS NOT NULL ORDER BY national_4hr_pct DESC, date LIMIT 1) AS best_date,
       (SELECT max(national_4hr_pct) FROM national_monthly) AS best_pct,
       (SELECT date FROM national_monthly WHERE national_4hr_pct IS NOT NULL ORDER BY national_4hr_pct ASC, date LIMIT 1) AS worst_date,
       (SELECT min(national_4hr_pct) FROM national_monthly) AS worst_pct
