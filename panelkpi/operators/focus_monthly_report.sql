-- needs: focus_provider_rows
-- The focus provider month by month.
SELECT strftime(date, '%b %Y') AS month, total_attendances, att_type1 AS type1_attendances, type1_4hr_pct AS pct_4hr,
       wait_12hr_plus_dta AS twelve_hr_waits, total_emerg_adm AS emergency_admissions
FROM focus_provider_rows ORDER BY date
