-- Responses of pages that no saved row has, with whether each succeeded.
SELECT * REPLACE (CASE WHEN good THEN body END AS body) FROM (
  SELECT request_id, page, page_offset, requested_at, body,
         CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' AND NOT list_contains(
           list_transform(CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'), false)
         ELSE false END AS good
  FROM main.api_pages WHERE page NOT IN (SELECT page FROM main.hourly_raw))
