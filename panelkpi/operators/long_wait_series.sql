-- needs: national_wait_trend
-- Chart data: 12-hour waits against the 50,000 threshold, with the trend.
SELECT date, wait_12hr_plus_dta, wait_12hr_plus_dta > 50000 AS over_threshold, trend
FROM national_wait_trend ORDER BY date
