-- needs: monthly_panel
-- National mean monthly rate with and without suspected non-submissions.
SELECT as_published, excluding, as_published - excluding AS delta
FROM (SELECT avg((CASE WHEN a > 0 THEN round_even((a::DOUBLE - b::DOUBLE) / a::DOUBLE * 100.0 * 10.0, 0) / 10.0 END)) AS as_published, avg((CASE WHEN ak > 0 THEN round_even((ak::DOUBLE - bk::DOUBLE) / ak::DOUBLE * 100.0 * 10.0, 0) / 10.0 END)) AS excluding
      FROM (SELECT date, coalesce(sum(att_type1), 0) AS a, coalesce(sum(over4hr_type1), 0) AS b,
                   coalesce(sum(CASE WHEN NOT coalesce((att_type1 > 500 AND over4hr_type1 = 0), false) THEN att_type1 END), 0) AS ak,
                   coalesce(sum(CASE WHEN NOT coalesce((att_type1 > 500 AND over4hr_type1 = 0), false) THEN over4hr_type1 END), 0) AS bk
            FROM monthly_panel GROUP BY date) AS m) AS r
