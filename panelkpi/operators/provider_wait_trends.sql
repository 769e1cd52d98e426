-- needs: monthly_panel
-- Per code: least-squares line of monthly 12-hour waits on month position.
SELECT org_code, count(*) AS n_months,
       CASE WHEN count(*) >= 2 THEN regr_slope(waits::DOUBLE, position::DOUBLE) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(waits::DOUBLE, position::DOUBLE) END AS intercept,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT org_code, date, waits, row_number() OVER (PARTITION BY org_code ORDER BY date) - 1 AS position
      FROM (SELECT org_code, date, sum(wait_12hr_plus_dta) AS waits FROM monthly_panel
            WHERE org_code IS NOT NULL GROUP BY org_code, date) AS m) AS p
GROUP BY org_code
