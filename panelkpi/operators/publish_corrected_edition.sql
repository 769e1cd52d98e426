-- needs: panel_received
-- Per month, what a correction removes and changes, and the national rate after and before it.
SELECT *, CASE WHEN type1_att > 0 THEN round_even((type1_att::DOUBLE - type1_over4hr) / type1_att * 100.0 * 10.0, 0) / 10.0 END AS corrected_4hr_pct,
       (SELECT CASE WHEN sum(att_type1) > 0 THEN round_even((sum(att_type1)::DOUBLE - coalesce(sum(over4hr_type1), 0)::DOUBLE) / sum(att_type1)::DOUBLE * 100.0 * 10.0, 0) / 10.0 END
        FROM panel_received p WHERE p.date = months.date) AS published_4hr_pct
FROM (
  SELECT date, count(*) FILTER (gone) AS superseded, count(*) FILTER (NOT gone AND copy > 1) AS repeated, count(*) FILTER (NOT gone AND copy = 1 AND missing) AS non_submissions,
         coalesce(sum(total_attendances) FILTER (NOT gone AND copy = 1), 0)::BIGINT AS total_attendances,
         coalesce(sum(att_type1) FILTER (NOT gone AND copy = 1 AND NOT missing AND over4hr_type1 IS NOT NULL), 0)::BIGINT AS type1_att,
         coalesce(sum(over4hr_type1) FILTER (NOT gone AND copy = 1 AND NOT missing AND att_type1 IS NOT NULL), 0)::BIGINT AS type1_over4hr
  FROM (
    SELECT *, coalesce(att_type1 > 500 AND over4hr_type1 = 0, false) AS missing,
           row_number() OVER (PARTITION BY gone, period, org_code, parent_org, org_name, date, att_type1, att_type2, att_other, att_booked_type1, att_booked_type2, att_booked_other, over4hr_type1, over4hr_type2, over4hr_other, over4hr_booked_type1, over4hr_booked_type2, over4hr_booked_other, wait_4_12hr_dta, wait_12hr_plus_dta, emerg_adm_type1, emerg_adm_type2, emerg_adm_other, emerg_adm_other2) AS copy
    FROM (SELECT p.*, r.newest IS NOT NULL AND NOT (contains(upper(period), 'REVISED') AND {'at': p.received_at, 'file': p.source_file} = r.newest) AS gone
          FROM panel_received p LEFT JOIN (SELECT org_code, org_name, date, max({'at': received_at, 'file': source_file}) AS newest
                                           FROM panel_received WHERE contains(upper(period), 'REVISED') GROUP BY ALL) AS r
            ON p.org_code = r.org_code AND p.org_name = r.org_name AND p.date = r.date) AS a
  ) AS b GROUP BY date
) AS months
