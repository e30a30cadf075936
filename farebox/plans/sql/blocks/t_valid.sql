-- Deltas with resets (negative) and spikes (above 10000) flagged and nulled.
SELECT control_area, unit, scp, reading_ts, previous_ts,
       CASE WHEN entry_reset OR coalesce(r_e > 10000, false) THEN NULL ELSE r_e END AS net_entries,
       CASE WHEN exit_reset OR coalesce(r_x > 10000, false) THEN NULL ELSE r_x END AS net_exits,
       entry_reset, exit_reset,
       coalesce(r_e > 10000, false) AS entry_spike, coalesce(r_x > 10000, false) AS exit_spike
FROM (
  SELECT *, coalesce(net_entries < 0, false) AS entry_reset, coalesce(net_exits < 0, false) AS exit_reset,
         CASE WHEN net_entries >= 0 THEN net_entries END AS r_e,
         CASE WHEN net_exits >= 0 THEN net_exits END AS r_x
  FROM t_deltas)
