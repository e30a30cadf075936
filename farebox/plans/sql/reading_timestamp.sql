-- blocks: t_ts
SELECT * FROM t_ts
