-- needs: file_lines
-- Pairs of files where an earlier one holds at least half of a later one's lines.
SELECT source_file, earlier_file, n_lines, n_shared, n_shared / n_lines AS share
FROM (
  SELECT l.source_file, e.source_file AS earlier_file, sum(least(l.n, e.n))::BIGINT AS n_shared
  FROM file_lines l JOIN file_lines e USING (line)
  JOIN submission_files lf ON lf.source_file = l.source_file
  JOIN submission_files ef ON ef.source_file = e.source_file
  WHERE ef.received_at < lf.received_at OR (ef.received_at = lf.received_at AND ef.source_file < lf.source_file)
  GROUP BY ALL
) AS pairs JOIN (SELECT source_file, sum(n)::BIGINT AS n_lines FROM file_lines GROUP BY ALL) AS sizes USING (source_file)
WHERE 2 * n_shared >= n_lines
