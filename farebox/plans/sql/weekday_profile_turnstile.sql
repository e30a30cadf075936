-- blocks: t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles, t_daily
SELECT dayname(date) AS day_of_week, CAST(sum(riders) AS BIGINT) AS total_entries, count(*) AS n_days,
       sum(riders) / count(*) AS avg_daily_entries
FROM (SELECT date, sum(net_entries) AS riders FROM t_daily WHERE net_entries IS NOT NULL GROUP BY date)
GROUP BY 1
