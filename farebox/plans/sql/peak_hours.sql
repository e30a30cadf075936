-- blocks: typed, routed, clean_rows, rides
-- System ridership per hour of day, ranked with gaps after ties.
SELECT hour, total_ridership, CAST(rank() OVER (ORDER BY total_ridership DESC) AS INTEGER) AS rank
FROM (SELECT hour, sum(ridership) AS total_ridership FROM rides GROUP BY hour)
