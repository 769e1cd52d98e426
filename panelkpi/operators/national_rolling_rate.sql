-- needs: national_monthly
-- Per month: the pooled Type 1 rate over the latest twelve calendar months up to it.
SELECT date, months_in_window, window_type1_att, window_type1_over4hr,
       CASE WHEN window_type1_att > 0
            THEN round_even((window_type1_att::DOUBLE - window_type1_over4hr::DOUBLE) / window_type1_att::DOUBLE * 100.0 * 10.0, 0) / 10.0
       END AS rolling_4hr_pct
FROM (SELECT date,
             count(*) OVER w AS months_in_window,
             sum(type1_att) OVER w AS window_type1_att,
             sum(type1_over4hr) OVER w AS window_type1_over4hr
      FROM national_monthly
      WINDOW w AS (ORDER BY year(date) * 12 + month(date) RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)) AS r
ORDER BY date
