-- needs: national_monthly, panel_received
-- The national series with the number of arrival days that reported each month, and the latest of them.
SELECT n.*, d.refreshes, d.last_refresh
FROM national_monthly n
JOIN (SELECT date, count(DISTINCT received_at::DATE) AS refreshes, max(received_at::DATE) AS last_refresh FROM panel_received GROUP BY date) AS d ON n.date = d.date
