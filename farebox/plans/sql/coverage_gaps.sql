-- blocks: typed, routed, clean_rows, rides
-- Missing dates of each station, gathered into runs by subtracting their place in order.
WITH missing AS (
  SELECT s.station_complex_id, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT station_complex_id FROM rides) s,
       (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM rides) d
  WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.station_complex_id = s.station_complex_id AND r.date = d.day)
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station_complex_id ORDER BY day) AS INTEGER) AS run,
         day NOT IN (SELECT date FROM rides) AS nowhere
  FROM missing
)
SELECT station_complex_id, min(day) AS first_missing, max(day) AS last_missing, count(*) AS days,
       count(*) FILTER (nowhere) AS system_days
FROM runs GROUP BY station_complex_id, run
