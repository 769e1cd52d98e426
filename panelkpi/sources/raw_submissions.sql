-- needs: header_layout
-- Every line's cells named by its own file's header; blanks and null tokens become NULL.
SELECT l.source_file,
       CASE WHEN l.cells[list_position(f.th, 'Period')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Period')] END AS period,
       CASE WHEN l.cells[list_position(f.th, 'Org Code')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Org Code')] END AS org_code,
       CASE WHEN l.cells[list_position(f.th, 'Parent Org')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Parent Org')] END AS parent_org,
       CASE WHEN l.cells[list_position(f.th, 'Org name')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Org name')] END AS org_name,
       CASE WHEN l.cells[list_position(f.th, 'A&E attendances Type 1')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'A&E attendances Type 1')] END AS att_type1,
       CASE WHEN l.cells[list_position(f.th, 'A&E attendances Type 2')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'A&E attendances Type 2')] END AS att_type2,
       CASE WHEN l.cells[list_position(f.th, 'A&E attendances Other A&E Department')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'A&E attendances Other A&E Department')] END AS att_other,
       CASE WHEN l.cells[list_position(f.th, 'A&E attendances Booked Appointments Type 1')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'A&E attendances Booked Appointments Type 1')] END AS att_booked_type1,
       CASE WHEN l.cells[list_position(f.th, 'A&E attendances Booked Appointments Type 2')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'A&E attendances Booked Appointments Type 2')] END AS att_booked_type2,
       CASE WHEN l.cells[list_position(f.th, 'A&E attendances Booked Appointments Other Department')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'A&E attendances Booked Appointments Other Department')] END AS att_booked_other,
       CASE WHEN l.cells[list_position(f.th, 'Attendances over 4hrs Type 1')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Attendances over 4hrs Type 1')] END AS over4hr_type1,
       CASE WHEN l.cells[list_position(f.th, 'Attendances over 4hrs Type 2')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Attendances over 4hrs Type 2')] END AS over4hr_type2,
       CASE WHEN l.cells[list_position(f.th, 'Attendances over 4hrs Other Department')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Attendances over 4hrs Other Department')] END AS over4hr_other,
       CASE WHEN l.cells[list_position(f.th, 'Attendances over 4hrs Booked Appointments Type 1')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Attendances over 4hrs Booked Appointments Type 1')] END AS over4hr_booked_type1,
       CASE WHEN l.cells[list_position(f.th, 'Attendances over 4hrs Booked Appointments Type 2')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Attendances over 4hrs Booked Appointments Type 2')] END AS over4hr_booked_type2,
       CASE WHEN l.cells[list_position(f.th, 'Attendances over 4hrs Booked Appointments Other Department')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Attendances over 4hrs Booked Appointments Other Department')] END AS over4hr_booked_other,
       CASE WHEN l.cells[list_position(f.th, 'Patients who have waited 4-12 hs from DTA to admission')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Patients who have waited 4-12 hs from DTA to admission')] END AS wait_4_12hr_dta,
       CASE WHEN l.cells[list_position(f.th, 'Patients who have waited 12+ hrs from DTA to admission')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Patients who have waited 12+ hrs from DTA to admission')] END AS wait_12hr_plus_dta,
       CASE WHEN l.cells[list_position(f.th, 'Emergency admissions via A&E - Type 1')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Emergency admissions via A&E - Type 1')] END AS emerg_adm_type1,
       CASE WHEN l.cells[list_position(f.th, 'Emergency admissions via A&E - Type 2')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Emergency admissions via A&E - Type 2')] END AS emerg_adm_type2,
       CASE WHEN l.cells[list_position(f.th, 'Emergency admissions via A&E - Other A&E department')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Emergency admissions via A&E - Other A&E department')] END AS emerg_adm_other,
       CASE WHEN l.cells[list_position(f.th, 'Other emergency admissions')] IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE l.cells[list_position(f.th, 'Other emergency admissions')] END AS emerg_adm_other2
FROM submission_lines l JOIN header_layout f ON l.source_file = f.source_file
