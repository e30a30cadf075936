-- Routed rows with the critical values present, ridership in range, and time parts.
SELECT transit_timestamp, transit_mode, station_complex_id, station_complex, borough,
       payment_method, fare_class_category, ridership, transfers, latitude, longitude,
       CAST(transit_timestamp AS DATE) AS date, CAST(hour(transit_timestamp) AS INTEGER) AS hour,
       dayname(transit_timestamp) AS day_of_week, page, year
FROM routed
WHERE transit_timestamp IS NOT NULL AND station_complex_id IS NOT NULL
  AND station_complex IS NOT NULL AND ridership IS NOT NULL
  AND ridership BETWEEN 0 AND 100000
