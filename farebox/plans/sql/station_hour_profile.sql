-- blocks: typed, routed, clean_rows, rides
-- Ridership per station and hour of day, averaged over the dates with rows at that hour.
SELECT station_complex_id, hour, sum(riders) AS total_ridership, count(*) AS n_days,
       sum(riders) / count(*) AS avg_ridership
FROM (SELECT station_complex_id, hour, date, sum(ridership) AS riders FROM rides GROUP BY 1, 2, 3)
GROUP BY 1, 2
