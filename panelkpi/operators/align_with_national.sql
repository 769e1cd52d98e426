-- needs: focus_provider_rows, national_monthly
-- Each focus month beside the national rate.
SELECT f.date, n.national_4hr_pct, f.type1_4hr_pct
FROM focus_provider_rows f JOIN national_monthly n ON f.date = n.date ORDER BY f.date
