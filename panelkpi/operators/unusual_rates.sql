-- needs: monthly_panel
-- Every rated row against the median rate of its code and the median distance from it.
SELECT org_code, date, att_type1, over4hr_type1, type1_4hr_pct, typical / 20.0::DOUBLE AS typical_pct, (2 * r - typical) / 20.0::DOUBLE AS deviation,
       spread / 40.0::DOUBLE AS spread, CASE WHEN spread > 0 THEN abs(2 * r - typical) * 2.0::DOUBLE / spread END AS score
FROM (SELECT *, (2 * median(abs(2 * r - typical)) OVER (PARTITION BY org_code))::BIGINT AS spread
      FROM (SELECT *, (2 * median(r) OVER (PARTITION BY org_code))::BIGINT AS typical
            FROM (SELECT *, round(type1_4hr_pct * 10)::BIGINT AS r FROM monthly_panel WHERE org_code IS NOT NULL AND type1_4hr_pct IS NOT NULL) AS a) AS b) AS c
