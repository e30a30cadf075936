-- blocks: t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles, t_daily
WITH per AS (
  SELECT s.station_name, CAST(sum(d.net_entries) AS BIGINT) AS total_entries, count(*) AS n_days,
         quantile_cont(d.net_entries, 0.25) AS q1_daily, quantile_cont(d.net_entries, 0.5) AS median_daily,
         quantile_cont(d.net_entries, 0.75) AS q3_daily
  FROM t_daily d JOIN t_stations s ON s.id = d.station_id WHERE d.net_entries IS NOT NULL GROUP BY 1)
SELECT station_name, total_entries, total_entries / (SELECT sum(total_entries) FROM per) AS share, n_days,
       q1_daily, median_daily, q3_daily FROM per
