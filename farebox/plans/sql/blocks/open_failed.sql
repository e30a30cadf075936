-- Open pages with an offset that no response answered.
SELECT DISTINCT page FROM (
  SELECT page, page_offset FROM open_responses GROUP BY page, page_offset HAVING NOT bool_or(coalesce(good, false)))
