-- blocks: typed, routed, clean_rows, rides
-- Station totals, shares of the system and interpolated quartiles of daily totals.
WITH daily AS (
  SELECT station_complex_id, date, sum(ridership) AS riders FROM rides GROUP BY 1, 2
), per AS (
  SELECT station_complex_id, sum(riders) AS total_ridership, count(*) AS n_days,
         quantile_cont(riders, 0.25) AS q1_daily, quantile_cont(riders, 0.5) AS median_daily,
         quantile_cont(riders, 0.75) AS q3_daily
  FROM daily GROUP BY 1
)
SELECT station_complex_id, total_ridership, total_ridership / (SELECT sum(total_ridership) FROM per) AS share,
       n_days, q1_daily, median_daily, q3_daily
FROM per
