-- needs: eligible_months, latest_names
-- Scorecard grouped on the code alone, under the latest name.
SELECT s.org_code, n.org_name, s.months_reported, s.avg_4hr_pct, s.worst_month_pct, s.total_type1_att
FROM (SELECT org_code, count(*) AS months_reported, ((CASE WHEN (count(*)) > 0 THEN sign(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) * ((2 * abs(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) + (count(*))) // (2 * (count(*)))) END)::DOUBLE / 10) AS avg_4hr_pct,
             min(type1_4hr_pct) AS worst_month_pct, sum(att_type1) AS total_type1_att
      FROM eligible_months GROUP BY org_code HAVING count(*) >= 18) AS s
LEFT JOIN latest_names n ON s.org_code IS NOT DISTINCT FROM n.org_code
