-- needs: national_monthly
-- National series with month labels and a 1-based sort order.
SELECT strftime(date, '%b %Y') AS date, total_attendances, total_over4hr, total_emerg_adm, wait_12hr_plus_dta,
       type1_att, type1_over4hr, national_4hr_pct, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS sort_order
FROM national_monthly ORDER BY sort_order
