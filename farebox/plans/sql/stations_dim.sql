-- blocks: t_ts, t_names, t_stations
SELECT * FROM t_stations
