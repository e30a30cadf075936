-- blocks: typed, routed
-- Nulls in each required column of routed rows with time parts.
SELECT * FROM (
  SELECT count(*) FILTER (WHERE transit_timestamp IS NULL) AS transit_timestamp,
         count(*) FILTER (WHERE station_complex_id IS NULL) AS station_complex_id,
         count(*) FILTER (WHERE station_complex IS NULL) AS station_complex,
         count(*) FILTER (WHERE ridership IS NULL) AS ridership,
         count(*) FILTER (WHERE transit_timestamp IS NULL) AS date,
         count(*) FILTER (WHERE transit_timestamp IS NULL) AS hour,
         count(*) FILTER (WHERE transit_timestamp IS NULL) AS day_of_week
  FROM routed)
UNPIVOT (null_count FOR column_name IN (transit_timestamp, station_complex_id, station_complex,
                                        ridership, date, hour, day_of_week))
