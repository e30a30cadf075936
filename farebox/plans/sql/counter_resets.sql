-- blocks: t_ts, t_dedup, t_deltas
SELECT control_area, unit, scp, reading_ts, CASE WHEN net_entries >= 0 THEN net_entries END AS net_entries,
       CASE WHEN net_exits >= 0 THEN net_exits END AS net_exits,
       coalesce(net_entries < 0, false) AS entry_reset, coalesce(net_exits < 0, false) AS exit_reset
FROM t_deltas
