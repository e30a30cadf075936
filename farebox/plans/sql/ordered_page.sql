-- blocks: typed, routed, clean_rows, rides
-- Rows 1001..1500 in a total order led by the timestamp.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY transit_timestamp NULLS FIRST, transit_mode NULLS FIRST,
         station_complex_id NULLS FIRST, station_complex NULLS FIRST, borough NULLS FIRST,
         payment_method NULLS FIRST, fare_class_category NULLS FIRST, ridership NULLS FIRST,
         transfers NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, date NULLS FIRST,
         hour NULLS FIRST, day_of_week NULLS FIRST, year NULLS FIRST) AS BIGINT) AS position, *
  FROM rides)
WHERE position BETWEEN 1001 AND 1500
