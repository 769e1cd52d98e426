-- needs: typed_rows
-- Each distinct period text after the total-row drop, its month and its line count.
SELECT period, any_value(date) AS date, count(*) AS n_lines
FROM typed_rows WHERE reason IS DISTINCT FROM 'total_row' GROUP BY period
