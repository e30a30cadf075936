-- Records of the latest good response of every offset, for open pages without a failed offset.
SELECT page, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM (
  SELECT * FROM open_responses WHERE good AND page NOT IN (SELECT page FROM open_failed)
  QUALIFY row_number() OVER (PARTITION BY page, page_offset ORDER BY requested_at DESC, request_id DESC) = 1)
