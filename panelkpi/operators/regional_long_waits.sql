-- needs: monthly_panel
-- Per real region and month: 12-hour waits, the national total and the region's share.
SELECT r.region, r.date, r.waits, n.national_waits,
       r.waits::DOUBLE / nullif(n.national_waits, 0)::DOUBLE * 100.0 AS share_pct
FROM (SELECT parent_org AS region, date, sum(wait_12hr_plus_dta) AS waits FROM monthly_panel
      WHERE parent_org IS NOT NULL AND NOT contains(upper(parent_org), 'TOTAL') GROUP BY parent_org, date) AS r
JOIN (SELECT date, sum(wait_12hr_plus_dta) AS national_waits FROM monthly_panel GROUP BY date) AS n ON r.date = n.date
