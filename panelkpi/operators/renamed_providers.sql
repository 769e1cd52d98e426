-- needs: monthly_panel
-- Codes under two or more names.
SELECT org_code, count(*) AS n_names FROM (SELECT DISTINCT org_code, org_name FROM monthly_panel) AS p
GROUP BY org_code HAVING count(*) >= 2
