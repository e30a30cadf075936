-- blocks: t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles
SELECT hour, total_entries, CAST(rank() OVER (ORDER BY total_entries DESC) AS INTEGER) AS rank FROM (
  SELECT CAST(hour(v.reading_ts) AS INTEGER) AS hour, CAST(sum(v.net_entries) AS BIGINT) AS total_entries
  FROM t_valid v WHERE v.net_entries IS NOT NULL
    AND EXISTS (SELECT 1 FROM t_turnstiles t WHERE t.control_area = v.control_area AND t.unit = v.unit AND t.scp = v.scp)
  GROUP BY 1)
