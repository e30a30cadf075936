-- blocks: t_ts, t_names, t_stations, t_turnstiles
SELECT * FROM t_turnstiles
