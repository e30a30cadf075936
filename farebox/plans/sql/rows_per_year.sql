-- blocks: typed, routed, clean_rows, clean_page
SELECT year, count(*) AS row_count FROM clean_page GROUP BY year
