-- needs: national_monthly
-- One-row national headline.
SELECT count(*) AS months, avg(total_attendances) AS mean_attendances, avg(national_4hr_pct) AS mean_4hr_pct,
       95.0::DOUBLE - avg(national_4hr_pct) AS gap_to_target
FROM national_monthly
