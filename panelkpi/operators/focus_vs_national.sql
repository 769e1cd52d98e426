-- needs: focus_provider_rows, national_headlines
-- The focus provider's mean rate against the national mean.
SELECT f.focus_rows, f.focus_mean_att, f.focus_mean_pct, h.mean_4hr_pct AS national_mean_pct,
       f.focus_mean_pct - h.mean_4hr_pct AS diff, abs(f.focus_mean_pct - h.mean_4hr_pct) AS abs_diff,
       CASE WHEN f.focus_mean_pct - h.mean_4hr_pct > 0 THEN 'above' ELSE 'below' END AS direction
FROM (SELECT count(*) AS focus_rows, avg(total_attendances) AS focus_mean_att, avg(type1_4hr_pct) AS focus_mean_pct
      FROM focus_provider_rows) AS f, national_headlines h
WHERE f.focus_rows > 0
