-- needs: monthly_panel
-- Per code, the name on its latest date (least name on a tie).
SELECT org_code, min(org_name) AS org_name
FROM (SELECT org_code, org_name, date, max(date) OVER (PARTITION BY org_code) AS last_date
      FROM monthly_panel WHERE org_name IS NOT NULL) AS n
WHERE date = last_date GROUP BY org_code
