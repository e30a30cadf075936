-- blocks: t_ts, t_names
SELECT * FROM t_names
