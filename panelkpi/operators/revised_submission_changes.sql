-- needs: panel_received
-- Provider-months reported by several files: first and last delivery's breaches.
SELECT org_code, date, count(*) AS n_files,
       arg_min(source_file, (received_at, source_file)) AS first_file,
       arg_max(source_file, (received_at, source_file)) AS last_file,
       arg_min(breaches, (received_at, source_file)) AS first_breaches,
       arg_max(breaches, (received_at, source_file)) AS last_breaches,
       arg_max(breaches, (received_at, source_file)) - arg_min(breaches, (received_at, source_file)) AS delta
FROM (SELECT org_code, date, source_file, received_at, coalesce(sum(over4hr_type1), 0) AS breaches
      FROM panel_received WHERE org_code IS NOT NULL GROUP BY org_code, date, source_file, received_at) AS f
GROUP BY org_code, date HAVING count(*) >= 2
