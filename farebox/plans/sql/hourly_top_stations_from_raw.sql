-- blocks: typed, routed, clean_rows, rides
-- The ten stations with the highest mean of their daily ridership totals.
WITH daily AS (
  SELECT station_complex_id, date, sum(ridership) AS riders FROM rides GROUP BY 1, 2
), per_station AS (
  SELECT station_complex_id, avg(riders) AS avg_daily_ridership FROM daily GROUP BY 1
), names AS (
  SELECT station_complex_id, min(station_complex) AS station_complex FROM rides GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY p.avg_daily_ridership DESC, p.station_complex_id) AS INTEGER) AS rank,
       p.station_complex_id, n.station_complex, p.avg_daily_ridership
FROM per_station p JOIN names n USING (station_complex_id)
QUALIFY rank <= 10
