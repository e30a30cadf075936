-- blocks: typed, routed, clean_rows, rides
-- One total per station and day.
SELECT station_complex_id, date, min(station_complex) AS station_complex, sum(ridership) AS riders,
       count(*) AS n_rows
FROM rides GROUP BY 1, 2
