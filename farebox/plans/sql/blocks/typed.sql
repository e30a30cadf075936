-- Typed hourly rows: missing-value tokens to NULL, ISO timestamps, plain decimal numbers.
SELECT
  CASE WHEN transit_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL
       WHEN regexp_full_match(transit_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       THEN TRY_CAST(transit_timestamp AS TIMESTAMP) END AS transit_timestamp,
  CASE WHEN transit_mode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE transit_mode END AS transit_mode,
  CASE WHEN station_complex_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE station_complex_id END AS station_complex_id,
  CASE WHEN station_complex IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE station_complex END AS station_complex,
  CASE WHEN borough IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE borough END AS borough,
  CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE payment_method END AS payment_method,
  CASE WHEN fare_class_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare_class_category END AS fare_class_category,
  CASE WHEN regexp_full_match(ridership, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(ridership) AS DOUBLE) END AS ridership,
  CASE WHEN regexp_full_match(transfers, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(transfers) AS DOUBLE) END AS transfers,
  CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
  page
FROM hourly_raw
