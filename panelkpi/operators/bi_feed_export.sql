-- needs: national_monthly
-- Compact dashboard feed.
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS sort_order, strftime(date, '%b-%y') AS month_label,
       total_attendances, national_4hr_pct, wait_12hr_plus_dta, total_emerg_adm
FROM national_monthly ORDER BY sort_order
