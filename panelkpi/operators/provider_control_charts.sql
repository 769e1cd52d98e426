-- needs: monthly_panel
-- Monthly rates per code with control limits, outlying months, and runs of seven months on one side.
SELECT org_code, date, rate, centre, lower, upper,
       coalesce(100 * abs(r * n - total) * (n - 1) > 266 * moved * n, false) AS outside,
       side <> 0 AND count(*) OVER (PARTITION BY org_code, side, place - among) >= 7 AS shift
FROM (SELECT *, total / n / 10.0::DOUBLE AS centre, CASE WHEN n > 1 THEN total / n / 10.0::DOUBLE - 0.266 * moved / (n - 1) END AS lower,
             CASE WHEN n > 1 THEN total / n / 10.0::DOUBLE + 0.266 * moved / (n - 1) END AS upper, sign(r * n - total) AS side,
             row_number() OVER (PARTITION BY org_code ORDER BY date) AS place, row_number() OVER (PARTITION BY org_code, sign(r * n - total) ORDER BY date) AS among
      FROM (SELECT *, count(*) OVER (PARTITION BY org_code) AS n, sum(r) OVER (PARTITION BY org_code) AS total, sum(step) OVER (PARTITION BY org_code) AS moved
            FROM (SELECT *, abs(r - lag(r) OVER (PARTITION BY org_code ORDER BY date)) AS step
                  FROM (SELECT org_code, date, round_even((sum(att_type1)::DOUBLE - sum(over4hr_type1)::DOUBLE) / sum(att_type1)::DOUBLE * 100.0 * 10.0, 0) / 10.0 AS rate,
                               (rate * 10)::BIGINT AS r
                        FROM monthly_panel WHERE org_code IS NOT NULL AND type1_4hr_pct IS NOT NULL GROUP BY org_code, date) AS a) AS b) AS c) AS d
