-- needs: typed_rows
-- Per delivered file: lines and where they went.
SELECT f.source_file, f.received_at, coalesce(t.lines, 0) AS lines, coalesce(t.total_rows, 0) AS total_rows,
       coalesce(t.undated_rows, 0) AS undated_rows, coalesce(t.over_100_rows, 0) AS over_100_rows,
       coalesce(t.panel_rows, 0) AS panel_rows
FROM submission_files f LEFT JOIN (
  SELECT source_file, count(*) AS lines, count_if(reason = 'total_row') AS total_rows,
         count_if(reason = 'undated') AS undated_rows, count_if(reason = 'rate_over_100') AS over_100_rows,
         count_if(reason IS NULL) AS panel_rows
  FROM typed_rows GROUP BY source_file) AS t ON f.source_file = t.source_file
