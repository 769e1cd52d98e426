-- needs: national_monthly
-- Least-squares line of 12-hour waits on month position.
SELECT date, position, wait_12hr_plus_dta, slope, intercept, intercept + slope * position AS trend
FROM (SELECT date, position, wait_12hr_plus_dta,
             CASE WHEN count(*) OVER () >= 2 THEN regr_slope(wait_12hr_plus_dta::DOUBLE, position::DOUBLE) OVER () END AS slope,
             CASE WHEN count(*) OVER () >= 2 THEN regr_intercept(wait_12hr_plus_dta::DOUBLE, position::DOUBLE) OVER () END AS intercept
      FROM (SELECT *, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS position FROM national_monthly) AS p) AS f
