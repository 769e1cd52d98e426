-- needs: monthly_panel
-- Per code: span, months present and months missing inside the span.
SELECT org_code, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS months_present,
       (date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date)) AS months_missing
FROM monthly_panel WHERE org_code IS NOT NULL GROUP BY org_code
