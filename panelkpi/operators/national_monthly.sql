-- needs: monthly_panel
-- One row per month: summed activity and the pooled Type 1 rate.
SELECT date, coalesce(sum(total_attendances), 0) AS total_attendances, coalesce(sum(total_over4hr), 0) AS total_over4hr,
       coalesce(sum(total_emerg_adm), 0) AS total_emerg_adm, coalesce(sum(wait_12hr_plus_dta), 0) AS wait_12hr_plus_dta,
       coalesce(sum(att_type1), 0) AS type1_att, coalesce(sum(over4hr_type1), 0) AS type1_over4hr,
       (CASE WHEN coalesce(sum(att_type1), 0) > 0 THEN round_even((coalesce(sum(att_type1), 0)::DOUBLE - coalesce(sum(over4hr_type1), 0)::DOUBLE) / coalesce(sum(att_type1), 0)::DOUBLE * 100.0 * 10.0, 0) / 10.0 END) AS national_4hr_pct
FROM monthly_panel GROUP BY date
