-- needs: dated_panel
-- The ingest checks with their print order.
SELECT 1 AS ordinal, 'missing' AS "check", 'total_attendances' AS "column", count_if(total_attendances IS NULL) AS n, count_if(total_attendances IS NULL)::DOUBLE / nullif(count(*), 0)::DOUBLE * 100.0 AS pct FROM dated_panel
UNION ALL
SELECT 2 AS ordinal, 'missing' AS "check", 'total_over4hr' AS "column", count_if(total_over4hr IS NULL) AS n, count_if(total_over4hr IS NULL)::DOUBLE / nullif(count(*), 0)::DOUBLE * 100.0 AS pct FROM dated_panel
UNION ALL
SELECT 3 AS ordinal, 'missing' AS "check", 'type1_4hr_pct' AS "column", count_if(type1_4hr_pct IS NULL) AS n, count_if(type1_4hr_pct IS NULL)::DOUBLE / nullif(count(*), 0)::DOUBLE * 100.0 AS pct FROM dated_panel
UNION ALL
SELECT 4 AS ordinal, 'missing' AS "check", 'total_emerg_adm' AS "column", count_if(total_emerg_adm IS NULL) AS n, count_if(total_emerg_adm IS NULL)::DOUBLE / nullif(count(*), 0)::DOUBLE * 100.0 AS pct FROM dated_panel
UNION ALL
SELECT 5 AS ordinal, 'negative' AS "check", 'total_attendances' AS "column", count_if(total_attendances < 0) AS n, NULL::DOUBLE AS pct FROM dated_panel
UNION ALL
SELECT 6 AS ordinal, 'negative' AS "check", 'total_over4hr' AS "column", count_if(total_over4hr < 0) AS n, NULL::DOUBLE AS pct FROM dated_panel
UNION ALL
SELECT 7 AS ordinal, 'negative' AS "check", 'total_emerg_adm' AS "column", count_if(total_emerg_adm < 0) AS n, NULL::DOUBLE AS pct FROM dated_panel
UNION ALL
SELECT 8 AS ordinal, 'breaches_exceed' AS "check", 'over4hr_type1' AS "column", count_if(over4hr_type1 > att_type1) AS n, NULL::DOUBLE AS pct FROM dated_panel
UNION ALL
SELECT 9 AS ordinal, 'low_rate' AS "check", 'type1_4hr_pct' AS "column", count_if(type1_4hr_pct < 50 AND att_type1 > 500) AS n, NULL::DOUBLE AS pct FROM dated_panel
UNION ALL
SELECT 10 AS ordinal, 'high_rate' AS "check", 'type1_4hr_pct' AS "column", count_if(type1_4hr_pct > 100) AS n, NULL::DOUBLE AS pct FROM dated_panel
UNION ALL
SELECT 11 AS ordinal, 'zero_activity' AS "check", 'total_attendances' AS "column", count_if(total_attendances = 0) AS n, NULL::DOUBLE AS pct FROM dated_panel
UNION ALL
SELECT 12 AS ordinal, 'zero_breach' AS "check", 'over4hr_type1' AS "column", count_if((att_type1 > 500 AND over4hr_type1 = 0)) AS n, NULL::DOUBLE AS pct FROM dated_panel
