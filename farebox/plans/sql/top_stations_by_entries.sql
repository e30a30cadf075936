-- blocks: t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles, t_daily
SELECT s.station_name, avg(d.net_entries) AS avg_daily_entries
FROM t_daily d JOIN t_stations s ON s.id = d.station_id
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
