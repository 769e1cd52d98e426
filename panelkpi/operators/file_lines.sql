-- needs: raw_submissions
-- How often each file holds each line, a line being the list of its named cells.
SELECT source_file, line, count(*) AS n
FROM (SELECT source_file, list_value(*COLUMNS(* EXCLUDE source_file)) AS line FROM raw_submissions) AS lines
GROUP BY ALL
