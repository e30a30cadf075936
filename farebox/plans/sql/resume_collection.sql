-- Wanted pages, whether each is saved, and its saved row count.
SELECT w.page, s.n IS NOT NULL AS saved, s.n AS saved_rows
FROM (SELECT DISTINCT page FROM api_pages) w
LEFT JOIN (SELECT page, count(*) AS n FROM hourly_raw GROUP BY page) s USING (page)
