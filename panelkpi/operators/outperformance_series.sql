-- needs: align_with_national
-- Chart data: focus against national, with the lead.
SELECT date, type1_4hr_pct, national_4hr_pct, type1_4hr_pct - national_4hr_pct AS lead,
       coalesce(type1_4hr_pct >= national_4hr_pct, false) AS ahead
FROM align_with_national ORDER BY date
