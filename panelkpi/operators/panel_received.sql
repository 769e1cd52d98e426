-- needs: panel_with_source
-- Panel rows with their file's arrival time.
SELECT p.*, f.received_at FROM panel_with_source p JOIN submission_files f ON p.source_file = f.source_file
