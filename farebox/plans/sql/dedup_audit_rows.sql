-- blocks: t_ts, t_dedup
SELECT * FROM t_dedup
