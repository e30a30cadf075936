-- blocks: typed, routed, clean_rows, rides
-- Monthly totals of all eight levels, with the share of the month and station choice.
WITH totals AS (
  SELECT CASE WHEN grouping(s) + grouping(p) + grouping(f) = 3 THEN 'ALL' ELSE concat_ws('+',
           CASE WHEN grouping(s) = 0 THEN 'station_complex_id' END, CASE WHEN grouping(p) = 0 THEN 'payment_method' END,
           CASE WHEN grouping(f) = 0 THEN 'fare_class_category' END) END AS level,
         month, s, p, f, sum(ridership) AS riders, sum(transfers) AS transfers, grouping(s) AS any_station
  FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, station_complex_id AS s, payment_method AS p,
               fare_class_category AS f, ridership, transfers FROM rides)
  GROUP BY month, CUBE (s, p, f)
)
SELECT t.level, t.month, t.s AS station_complex_id, t.p AS payment_method, t.f AS fare_class_category,
       t.riders, t.transfers, t.riders / nullif(w.riders, 0) AS share
FROM totals t JOIN totals w ON w.level IN ('ALL', 'station_complex_id') AND w.any_station = t.any_station
  AND w.month = t.month AND w.s IS NOT DISTINCT FROM t.s
