-- needs: raw_submissions
-- Per measure column: non-blank cells that are not whole numbers, and blank cells.
SELECT 'att_type1' AS "column", count_if(att_type1 IS NOT NULL AND NOT (regexp_matches(trim(att_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(att_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(att_type1 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'att_type2' AS "column", count_if(att_type2 IS NOT NULL AND NOT (regexp_matches(trim(att_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(att_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(att_type2 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'att_other' AS "column", count_if(att_other IS NOT NULL AND NOT (regexp_matches(trim(att_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(att_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(att_other IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'att_booked_type1' AS "column", count_if(att_booked_type1 IS NOT NULL AND NOT (regexp_matches(trim(att_booked_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(att_booked_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(att_booked_type1 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'att_booked_type2' AS "column", count_if(att_booked_type2 IS NOT NULL AND NOT (regexp_matches(trim(att_booked_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(att_booked_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(att_booked_type2 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'att_booked_other' AS "column", count_if(att_booked_other IS NOT NULL AND NOT (regexp_matches(trim(att_booked_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(att_booked_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(att_booked_other IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'over4hr_type1' AS "column", count_if(over4hr_type1 IS NOT NULL AND NOT (regexp_matches(trim(over4hr_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(over4hr_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(over4hr_type1 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'over4hr_type2' AS "column", count_if(over4hr_type2 IS NOT NULL AND NOT (regexp_matches(trim(over4hr_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(over4hr_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(over4hr_type2 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'over4hr_other' AS "column", count_if(over4hr_other IS NOT NULL AND NOT (regexp_matches(trim(over4hr_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(over4hr_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(over4hr_other IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'over4hr_booked_type1' AS "column", count_if(over4hr_booked_type1 IS NOT NULL AND NOT (regexp_matches(trim(over4hr_booked_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(over4hr_booked_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(over4hr_booked_type1 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'over4hr_booked_type2' AS "column", count_if(over4hr_booked_type2 IS NOT NULL AND NOT (regexp_matches(trim(over4hr_booked_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(over4hr_booked_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(over4hr_booked_type2 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'over4hr_booked_other' AS "column", count_if(over4hr_booked_other IS NOT NULL AND NOT (regexp_matches(trim(over4hr_booked_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(over4hr_booked_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(over4hr_booked_other IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'wait_4_12hr_dta' AS "column", count_if(wait_4_12hr_dta IS NOT NULL AND NOT (regexp_matches(trim(wait_4_12hr_dta, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(wait_4_12hr_dta, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(wait_4_12hr_dta IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'wait_12hr_plus_dta' AS "column", count_if(wait_12hr_plus_dta IS NOT NULL AND NOT (regexp_matches(trim(wait_12hr_plus_dta, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(wait_12hr_plus_dta, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(wait_12hr_plus_dta IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'emerg_adm_type1' AS "column", count_if(emerg_adm_type1 IS NOT NULL AND NOT (regexp_matches(trim(emerg_adm_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(emerg_adm_type1, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(emerg_adm_type1 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'emerg_adm_type2' AS "column", count_if(emerg_adm_type2 IS NOT NULL AND NOT (regexp_matches(trim(emerg_adm_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(emerg_adm_type2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(emerg_adm_type2 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'emerg_adm_other' AS "column", count_if(emerg_adm_other IS NOT NULL AND NOT (regexp_matches(trim(emerg_adm_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(emerg_adm_other, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(emerg_adm_other IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
UNION ALL
SELECT 'emerg_adm_other2' AS "column", count_if(emerg_adm_other2 IS NOT NULL AND NOT (regexp_matches(trim(emerg_adm_other2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+(\.0+)?$') AND TRY_CAST(regexp_extract(trim(emerg_adm_other2, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '^[+-]?[0-9]+', 0) AS BIGINT) IS NOT NULL)) AS n_bad, count_if(emerg_adm_other2 IS NULL) AS n_null FROM raw_submissions WHERE NOT coalesce(upper(org_code) = 'TOTAL', false)
