-- needs: national_monthly
-- First month's 12-hour waits and the peak.
SELECT (SELECT min(date) FROM national_monthly) AS first_date,
       (SELECT wait_12hr_plus_dta FROM national_monthly ORDER BY date LIMIT 1) AS first_value,
       (SELECT date FROM national_monthly ORDER BY wait_12hr_plus_dta DESC, date LIMIT 1) AS peak_date,
       (SELECT max(wait_12hr_plus_dta) FROM national_monthly) AS peak_value
