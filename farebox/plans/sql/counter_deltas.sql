-- blocks: t_ts, t_dedup, t_deltas
SELECT control_area, unit, scp, reading_ts, entries, exits, net_entries, net_exits FROM t_deltas
