-- needs: national_monthly, best_worst_month
-- Chart data: rate against the 95% target.
SELECT n.date, n.national_4hr_pct, 95.0::DOUBLE AS target, 95.0::DOUBLE - n.national_4hr_pct AS gap,
       95.0::DOUBLE - least(n.national_4hr_pct, 95.0::DOUBLE) AS gap_clipped,
       coalesce(n.national_4hr_pct IS NOT NULL AND n.date = b.best_date, false) AS is_best,
       coalesce(n.national_4hr_pct IS NOT NULL AND n.date = b.worst_date, false) AS is_worst
FROM national_monthly n, best_worst_month b ORDER BY n.date
