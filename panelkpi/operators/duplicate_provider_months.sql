-- needs: panel_with_source
-- Provider-months held more than once.
SELECT org_code, date, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT org_name) + max(CASE WHEN org_name IS NULL THEN 1 ELSE 0 END) AS n_names
FROM panel_with_source WHERE org_code IS NOT NULL GROUP BY org_code, date HAVING count(*) >= 2
