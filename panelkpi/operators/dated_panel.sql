-- needs: typed_rows
-- The derived panel before rates over 100 are removed (with each row's source file).
SELECT source_file, period, org_code, parent_org, org_name, att_type1, att_type2, att_other, att_booked_type1, att_booked_type2, att_booked_other, over4hr_type1, over4hr_type2, over4hr_other, over4hr_booked_type1, over4hr_booked_type2, over4hr_booked_other, wait_4_12hr_dta, wait_12hr_plus_dta, emerg_adm_type1, emerg_adm_type2, emerg_adm_other, emerg_adm_other2, date, total_attendances, total_over4hr, type1_4hr_pct, total_emerg_adm
FROM typed_rows
WHERE reason IS NULL OR reason = 'rate_over_100'
