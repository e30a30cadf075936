-- Non-null count and inferred type of each raw column.
WITH src AS (SELECT * FROM hourly_raw), c AS (
  SELECT 'transit_timestamp' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN transit_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE transit_timestamp END AS v FROM src)
  UNION ALL
  SELECT 'transit_mode' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN transit_mode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE transit_mode END AS v FROM src)
  UNION ALL
  SELECT 'station_complex_id' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN station_complex_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE station_complex_id END AS v FROM src)
  UNION ALL
  SELECT 'station_complex' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN station_complex IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE station_complex END AS v FROM src)
  UNION ALL
  SELECT 'borough' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN borough IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE borough END AS v FROM src)
  UNION ALL
  SELECT 'payment_method' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE payment_method END AS v FROM src)
  UNION ALL
  SELECT 'fare_class_category' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN fare_class_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare_class_category END AS v FROM src)
  UNION ALL
  SELECT 'ridership' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN ridership IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE ridership END AS v FROM src)
  UNION ALL
  SELECT 'transfers' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN transfers IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE transfers END AS v FROM src)
  UNION ALL
  SELECT 'latitude' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE latitude END AS v FROM src)
  UNION ALL
  SELECT 'longitude' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE longitude END AS v FROM src)
  UNION ALL
  SELECT 'georeference' AS column_name, count(v) AS n,
         count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+')) AS n_int,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS n_num
  FROM (SELECT CASE WHEN georeference IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE georeference END AS v FROM src)
)
SELECT column_name, n AS non_null, CASE WHEN n = 0 THEN 'string' WHEN n_int = n THEN 'bigint' WHEN n_num = n THEN 'double' ELSE 'string' END AS inferred_type FROM c
UNION ALL SELECT 'page', count(page), 'bigint' FROM hourly_raw
