-- needs: monthly_panel, latest_names
-- Providers by their breaches beyond 5% of attendances, with shares of all such breaches.
SELECT row_number() OVER ranked AS rank, s.org_code, n.org_name, type1_att, type1_over4hr, excess / 20.0::DOUBLE AS excess_breaches,
       coalesce(100.0::DOUBLE * greatest(excess, 0) / nullif(sum(greatest(excess, 0)) OVER (), 0), 0) AS share,
       coalesce(100.0::DOUBLE * sum(greatest(excess, 0)) OVER (ranked ROWS UNBOUNDED PRECEDING) / nullif(sum(greatest(excess, 0)) OVER (), 0), 0) AS cumulative_share
FROM (SELECT org_code, sum(att_type1)::BIGINT AS type1_att, sum(over4hr_type1)::BIGINT AS type1_over4hr, (20 * sum(over4hr_type1) - sum(att_type1))::BIGINT AS excess
      FROM monthly_panel WHERE type1_4hr_pct IS NOT NULL GROUP BY org_code) AS s
LEFT JOIN latest_names n ON s.org_code IS NOT DISTINCT FROM n.org_code
WINDOW ranked AS (ORDER BY excess DESC, s.org_code ASC NULLS LAST)
