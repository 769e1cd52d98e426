-- needs: per_file
-- Per file with panel rows: month, arrival lag, revision flag and late-arrival flag.
SELECT a.source_file, a.month, a.received_at,
       CAST(date_diff('day', a.month + INTERVAL 1 MONTH, CAST(a.received_at AS DATE)) AS INTEGER) AS lag_days,
       a.revised,
       EXISTS (SELECT 1 FROM per_file b WHERE b.month > a.month AND b.received_at < a.received_at) AS arrived_after_later_month
FROM per_file a
