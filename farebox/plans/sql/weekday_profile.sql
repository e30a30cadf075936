-- blocks: typed, routed, clean_rows, rides
-- System ridership by weekday over the dates with rows.
SELECT dayname(date) AS day_of_week, sum(riders) AS total_ridership, count(*) AS n_days,
       sum(riders) / count(*) AS avg_daily_ridership
FROM (SELECT date, sum(ridership) AS riders FROM rides GROUP BY date)
GROUP BY 1
