-- needs: eligible_months
-- Per code, name and region over eligible months, kept at 18 months or more.
SELECT org_code, org_name, parent_org AS region, count(*) AS months_reported,
       ((CASE WHEN (count(*)) > 0 THEN sign(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) * ((2 * abs(sum(CAST(round(type1_4hr_pct * 10) AS BIGINT))) + (count(*))) // (2 * (count(*)))) END)::DOUBLE / 10) AS avg_4hr_pct, min(type1_4hr_pct) AS worst_month_pct,
       sum(att_type1) AS total_type1_att
FROM eligible_months GROUP BY org_code, org_name, parent_org HAVING count(*) >= 18
