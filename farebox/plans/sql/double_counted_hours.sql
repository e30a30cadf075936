-- blocks: typed, routed, clean_rows, rides
-- Combinations that should have one row but have more.
SELECT transit_timestamp, transit_mode, station_complex_id, payment_method, fare_class_category, count(*) AS n_rows,
       count(DISTINCT ridership) AS n_counts, min(ridership) AS lowest, max(ridership) AS highest, sum(ridership) AS counted
FROM rides
WHERE transit_timestamp IS NOT NULL AND transit_mode IS NOT NULL AND station_complex_id IS NOT NULL
  AND payment_method IS NOT NULL AND fare_class_category IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
