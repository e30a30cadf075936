-- Rows whose timestamp text is null or parses, with the parsed value.
SELECT page, timestamp_text, transit_timestamp FROM (
  SELECT page, transit_timestamp AS timestamp_text,
         CASE WHEN regexp_full_match(transit_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(transit_timestamp AS TIMESTAMP) END AS transit_timestamp
  FROM hourly_raw)
WHERE timestamp_text IS NULL OR transit_timestamp IS NOT NULL
