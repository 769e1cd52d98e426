-- needs: panel_with_source
-- All panel rows with the file they came from.
SELECT source_file, org_code, org_name, parent_org, date, att_type1, over4hr_type1, total_attendances, total_over4hr, type1_4hr_pct, total_emerg_adm, wait_12hr_plus_dta, period, att_type2, att_other, att_booked_type1, att_booked_type2, att_booked_other, over4hr_type2, over4hr_other, over4hr_booked_type1, over4hr_booked_type2, over4hr_booked_other, wait_4_12hr_dta, emerg_adm_type1, emerg_adm_type2, emerg_adm_other, emerg_adm_other2
FROM panel_with_source
