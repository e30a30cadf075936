-- Rows per page and the running total in page order.
SELECT page, rows, CAST(sum(rows) OVER (ORDER BY page) AS BIGINT) AS running_total
FROM (SELECT page, count(*) AS rows FROM hourly_raw GROUP BY page)
