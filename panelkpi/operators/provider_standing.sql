-- needs: provider_ranking, national_headlines
-- One provider's standing among ranked providers.
SELECT r.org_code, r.rank, (SELECT count(*) FROM provider_ranking) AS n_ranked, r.mean_att, r.mean_4hr,
       h.mean_4hr_pct AS national_mean, r.mean_4hr - h.mean_4hr_pct AS lead
FROM provider_ranking r, national_headlines h WHERE r.org_code = 'T00000'
