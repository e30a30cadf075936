-- blocks: typed, routed, clean_rows, rides
-- Statistics of each numeric clean column over its non-null values.
SELECT * FROM (
  SELECT 'ridership' AS column_name, count(ridership) AS count, avg(ridership) AS mean, stddev_samp(ridership) AS stddev,
         min(ridership) AS min, quantile_cont(ridership, 0.25) AS q1, quantile_cont(ridership, 0.5) AS median,
         quantile_cont(ridership, 0.75) AS q3, max(ridership) AS max FROM rides
  UNION ALL
  SELECT 'transfers', count(transfers), avg(transfers), stddev_samp(transfers), min(transfers),
         quantile_cont(transfers, 0.25), quantile_cont(transfers, 0.5), quantile_cont(transfers, 0.75), max(transfers) FROM rides
  UNION ALL
  SELECT 'latitude', count(latitude), avg(latitude), stddev_samp(latitude), min(latitude),
         quantile_cont(latitude, 0.25), quantile_cont(latitude, 0.5), quantile_cont(latitude, 0.75), max(latitude) FROM rides
  UNION ALL
  SELECT 'longitude', count(longitude), avg(longitude), stddev_samp(longitude), min(longitude),
         quantile_cont(longitude, 0.25), quantile_cont(longitude, 0.5), quantile_cont(longitude, 0.75), max(longitude) FROM rides
  UNION ALL
  SELECT 'hour', count(hour), avg(hour), stddev_samp(hour), CAST(min(hour) AS DOUBLE),
         quantile_cont(hour, 0.25), quantile_cont(hour, 0.5), quantile_cont(hour, 0.75), CAST(max(hour) AS DOUBLE) FROM rides
)
