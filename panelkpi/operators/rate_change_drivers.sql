-- needs: monthly_panel
-- Per code, what its own rate and its share of attendances add to the national rate's change between the years.
SELECT org_code, rate_1, rate_2, share_1, share_2, coalesce((rate_2 - rate_1) * (share_1 + share_2) / 2, 0) AS own_effect,
       (share_2 - share_1) * (coalesce((rate_1 + rate_2) / 2, rate_1, rate_2) - (nation_1 + nation_2) / 2) AS mix_effect
FROM (SELECT org_code, 100.0::DOUBLE * (a1 - o1) / a1 AS rate_1, 100.0::DOUBLE * (a2 - o2) / a2 AS rate_2,
             coalesce(a1, 0)::DOUBLE / sum(a1) OVER () AS share_1, coalesce(a2, 0)::DOUBLE / sum(a2) OVER () AS share_2,
             100.0::DOUBLE * (sum(a1) OVER () - sum(o1) OVER ()) / sum(a1) OVER () AS nation_1, 100.0::DOUBLE * (sum(a2) OVER () - sum(o2) OVER ()) / sum(a2) OVER () AS nation_2
      FROM (SELECT org_code, sum(att_type1) FILTER (date < DATE '2024-04-01') AS a1, sum(over4hr_type1) FILTER (date < DATE '2024-04-01') AS o1,
                   sum(att_type1) FILTER (date >= DATE '2024-04-01') AS a2, sum(over4hr_type1) FILTER (date >= DATE '2024-04-01') AS o2
            FROM monthly_panel WHERE type1_4hr_pct IS NOT NULL GROUP BY org_code) AS s) AS r
WHERE nation_1 IS NOT NULL AND nation_2 IS NOT NULL
