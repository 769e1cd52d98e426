-- needs: monthly_panel
-- Codes with suspected non-submissions.
SELECT org_code, count(*) AS n_rows, sum(att_type1) AS attendances, min(date) AS first_date, max(date) AS last_date
FROM monthly_panel WHERE org_code IS NOT NULL AND (att_type1 > 500 AND over4hr_type1 = 0) GROUP BY org_code
