-- needs: panel_with_source
-- Per file with panel rows: its least month, revision flag and arrival time.
SELECT p.source_file, min(p.date) AS month, bool_or(contains(upper(p.period), 'REVISED')) AS revised, any_value(f.received_at) AS received_at
FROM panel_with_source p JOIN submission_files f ON p.source_file = f.source_file GROUP BY p.source_file
