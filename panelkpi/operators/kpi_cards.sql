-- needs: focus_provider_rows, national_headlines
-- The three dashboard card numbers.
SELECT h.mean_4hr_pct AS national_mean_pct, 95.0::DOUBLE AS target,
       (SELECT avg(type1_4hr_pct) FROM focus_provider_rows) AS focus_mean_pct
FROM national_headlines h
