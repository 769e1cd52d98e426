-- needs: monthly_panel
-- For codes with several names: when each name was used.
SELECT org_code, org_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
FROM monthly_panel
WHERE org_code IN (SELECT org_code FROM (SELECT DISTINCT org_code, org_name FROM monthly_panel WHERE org_code IS NOT NULL) AS d
                   GROUP BY org_code HAVING count(*) >= 2)
GROUP BY org_code, org_name
