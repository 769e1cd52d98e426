-- needs: monthly_panel
-- Distinct code and name pairs.
SELECT DISTINCT org_code, org_name FROM monthly_panel
