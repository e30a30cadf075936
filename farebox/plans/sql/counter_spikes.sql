-- blocks: t_ts, t_dedup, t_deltas, t_valid
SELECT control_area, unit, scp, reading_ts, net_entries, net_exits, entry_reset, exit_reset, entry_spike, exit_spike FROM t_valid
