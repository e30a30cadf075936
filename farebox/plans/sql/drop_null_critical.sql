-- blocks: typed, routed
SELECT * FROM routed
WHERE transit_timestamp IS NOT NULL AND station_complex_id IS NOT NULL
  AND station_complex IS NOT NULL AND ridership IS NOT NULL
