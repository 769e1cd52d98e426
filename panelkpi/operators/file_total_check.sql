-- needs: raw_submissions, header_layout
-- Each file's total line against the sum of its other lines, per measure that its header names.
SELECT source_file, measure, published, summed, summed - published AS difference, coalesce(summed = published, false) AS agrees
FROM (
  SELECT source_file, measure, header, max(CASE WHEN is_total THEN n END) AS published, coalesce(sum(CASE WHEN NOT is_total THEN n END), 0)::BIGINT AS summed
  FROM (
    SELECT source_file, measure, header, coalesce(upper(trim(org_code, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) = 'TOTAL', false) AS is_total,
           CASE WHEN regexp_matches(t, '^[+-]?[0-9]+(\.0+)?$') THEN TRY_CAST(string_split(t, '.')[1] AS BIGINT) END AS n
    FROM (SELECT source_file, org_code, measure, trim(v, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS t FROM raw_submissions
          UNPIVOT INCLUDE NULLS (v FOR measure IN (att_type1, att_type2, att_other, att_booked_type1, att_booked_type2, att_booked_other, over4hr_type1, over4hr_type2, over4hr_other, over4hr_booked_type1, over4hr_booked_type2, over4hr_booked_other, wait_4_12hr_dta, wait_12hr_plus_dta, emerg_adm_type1, emerg_adm_type2, emerg_adm_other, emerg_adm_other2))) AS cells
    JOIN (VALUES ('att_type1', 'A&E attendances Type 1'),
             ('att_type2', 'A&E attendances Type 2'),
             ('att_other', 'A&E attendances Other A&E Department'),
             ('att_booked_type1', 'A&E attendances Booked Appointments Type 1'),
             ('att_booked_type2', 'A&E attendances Booked Appointments Type 2'),
             ('att_booked_other', 'A&E attendances Booked Appointments Other Department'),
             ('over4hr_type1', 'Attendances over 4hrs Type 1'),
             ('over4hr_type2', 'Attendances over 4hrs Type 2'),
             ('over4hr_other', 'Attendances over 4hrs Other Department'),
             ('over4hr_booked_type1', 'Attendances over 4hrs Booked Appointments Type 1'),
             ('over4hr_booked_type2', 'Attendances over 4hrs Booked Appointments Type 2'),
             ('over4hr_booked_other', 'Attendances over 4hrs Booked Appointments Other Department'),
             ('wait_4_12hr_dta', 'Patients who have waited 4-12 hs from DTA to admission'),
             ('wait_12hr_plus_dta', 'Patients who have waited 12+ hrs from DTA to admission'),
             ('emerg_adm_type1', 'Emergency admissions via A&E - Type 1'),
             ('emerg_adm_type2', 'Emergency admissions via A&E - Type 2'),
             ('emerg_adm_other', 'Emergency admissions via A&E - Other A&E department'),
             ('emerg_adm_other2', 'Other emergency admissions')) AS named(measure, header) USING (measure)
  ) AS numbers GROUP BY ALL
) AS sums
WHERE list_contains((SELECT th FROM header_layout f WHERE f.source_file = sums.source_file), header)
