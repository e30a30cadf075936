-- blocks: typed, routed, clean_rows, clean_page
-- Rows per page and year before and after cleaning.
WITH b AS (SELECT page, year, count(*) AS rows_before FROM routed GROUP BY 1, 2),
     a AS (SELECT page, year, count(*) AS rows_after FROM clean_page GROUP BY 1, 2)
SELECT b.page, b.year, b.rows_before, b.rows_before - coalesce(a.rows_after, 0) AS rows_removed,
       coalesce(a.rows_after, 0) AS rows_after, coalesce(a.rows_after, 0) / b.rows_before AS share_retained
FROM b LEFT JOIN a USING (page, year)
