-- blocks: open_responses, open_failed, open_records
SELECT page, state, rows, CAST(coalesce(sum(rows) OVER (ORDER BY page), 0) AS BIGINT) AS running_total
FROM (
  SELECT w.page, CASE WHEN s.n IS NOT NULL THEN 'saved' WHEN f.page IS NULL THEN 'fetched' ELSE 'failed' END AS state,
         CASE WHEN s.n IS NOT NULL THEN s.n WHEN f.page IS NULL THEN coalesce(r.n, 0) END AS rows
  FROM (SELECT DISTINCT page FROM api_pages) w
  LEFT JOIN (SELECT page, count(*) AS n FROM hourly_raw GROUP BY page) s ON s.page = w.page
  LEFT JOIN open_failed f ON f.page = w.page
  LEFT JOIN (SELECT page, count(*) AS n FROM open_records GROUP BY page) r ON r.page = w.page)
