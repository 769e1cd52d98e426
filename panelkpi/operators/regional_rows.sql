-- needs: monthly_panel
-- Eligible rows of real regions, with every panel column.
SELECT * FROM monthly_panel WHERE att_type1 >= 500 AND type1_4hr_pct IS NOT NULL
  AND parent_org IS NOT NULL AND NOT contains(upper(parent_org), 'TOTAL')
