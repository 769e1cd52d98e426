-- needs: monthly_panel
-- Provider-months that count in league tables.
SELECT org_code, org_name, parent_org, date, att_type1, over4hr_type1, type1_4hr_pct
FROM monthly_panel WHERE att_type1 >= 500 AND type1_4hr_pct IS NOT NULL
