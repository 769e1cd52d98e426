-- needs: national_monthly
-- National monthly trend report.
SELECT strftime(date, '%b %Y') AS month, ((CASE WHEN (10000) > 0 THEN sign(total_attendances) * ((2 * abs(total_attendances) + (10000)) // (2 * (10000))) END)::DOUBLE / 100) AS attendances_millions,
       national_4hr_pct AS pct_within_4hr, (950 - CAST(round(national_4hr_pct * 10) AS BIGINT))::DOUBLE / 10 AS gap_from_target,
       wait_12hr_plus_dta AS twelve_hr_waits
FROM national_monthly ORDER BY date
