-- One text row per record of the status-200 responses whose body is a JSON array of objects.
WITH ok AS (
  SELECT request_id, page, page_offset, body FROM api_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND NOT list_contains(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'), false)
), recs AS (
  SELECT request_id, page, page_offset, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM ok
)
SELECT request_id, page, page_offset,
  json_extract_string(e, '$.transit_timestamp') AS transit_timestamp, json_extract_string(e, '$.transit_mode') AS transit_mode,
  json_extract_string(e, '$.station_complex_id') AS station_complex_id, json_extract_string(e, '$.station_complex') AS station_complex,
  json_extract_string(e, '$.borough') AS borough, json_extract_string(e, '$.payment_method') AS payment_method,
  json_extract_string(e, '$.fare_class_category') AS fare_class_category, json_extract_string(e, '$.ridership') AS ridership,
  json_extract_string(e, '$.transfers') AS transfers, json_extract_string(e, '$.latitude') AS latitude,
  json_extract_string(e, '$.longitude') AS longitude, json_extract_string(e, '$.georeference') AS georeference
FROM recs
