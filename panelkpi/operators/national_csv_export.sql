-- needs: national_monthly
-- The national series as published to CSV.
SELECT * FROM national_monthly ORDER BY date
