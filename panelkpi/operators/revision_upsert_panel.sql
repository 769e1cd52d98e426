-- needs: panel_received
-- Per provider-month, only the rows of the latest-arriving file.
SELECT source_file, received_at, org_code, org_name, parent_org, date, att_type1, over4hr_type1, total_attendances, total_over4hr, type1_4hr_pct, total_emerg_adm, wait_12hr_plus_dta, period, att_type2, att_other, att_booked_type1, att_booked_type2, att_booked_other, over4hr_type2, over4hr_other, over4hr_booked_type1, over4hr_booked_type2, over4hr_booked_other, wait_4_12hr_dta, emerg_adm_type1, emerg_adm_type2, emerg_adm_other, emerg_adm_other2
FROM (SELECT *, max(received_at) OVER (PARTITION BY org_code, date) AS last_at FROM panel_received) AS a
WHERE org_code IS NULL
   OR (received_at = last_at AND source_file = (SELECT max(b.source_file) FROM panel_received b
                                               WHERE b.org_code = a.org_code AND b.date = a.date AND b.received_at = a.last_at))
