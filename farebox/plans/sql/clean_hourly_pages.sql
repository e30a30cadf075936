-- blocks: typed, routed, clean_rows, clean_page
SELECT * FROM clean_page
