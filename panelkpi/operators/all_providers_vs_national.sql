-- needs: monthly_panel, national_monthly
-- Every rated provider-month beside the national rate.
SELECT p.org_code, p.date, p.type1_4hr_pct, n.national_4hr_pct, p.type1_4hr_pct - n.national_4hr_pct AS lead,
       coalesce(p.type1_4hr_pct >= n.national_4hr_pct, false) AS ahead
FROM monthly_panel p JOIN national_monthly n ON p.date = n.date WHERE p.type1_4hr_pct IS NOT NULL
