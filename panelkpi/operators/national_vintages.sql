-- needs: panel_received
-- The national rate of each month as known at the start of every later month, from the latest file so far of each provider-month.
SELECT as_of, date, type1_att, type1_over4hr, national_4hr_pct,
       national_4hr_pct - first_value(national_4hr_pct) OVER (PARTITION BY date ORDER BY as_of) AS revision
FROM (SELECT as_of, date, coalesce(sum(att_type1), 0)::BIGINT AS type1_att, coalesce(sum(over4hr_type1), 0)::BIGINT AS type1_over4hr,
             CASE WHEN sum(att_type1) > 0 THEN round_even((sum(att_type1)::DOUBLE - coalesce(sum(over4hr_type1), 0)::DOUBLE) / sum(att_type1)::DOUBLE * 100.0 * 10.0, 0) / 10.0 END AS national_4hr_pct
      FROM (SELECT as_of, p.*, rank() OVER (PARTITION BY as_of, org_code, date ORDER BY received_at DESC, source_file DESC) AS place
            FROM (SELECT unnest(generate_series((date_trunc('month', min(received_at)) + INTERVAL 1 MONTH)::TIMESTAMP, (date_trunc('month', max(received_at)) + INTERVAL 1 MONTH)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS as_of
                  FROM submission_files) AS m
            JOIN panel_received p ON p.received_at < m.as_of) AS known
      WHERE place = 1 OR org_code IS NULL GROUP BY as_of, date) AS v
