-- blocks: t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles
-- Every valid delta cut at full hours, each part with its share of the time.
WITH parts AS (
  SELECT s.station_name, v.previous_ts, v.reading_ts, v.net_entries, v.net_exits,
         unnest(generate_series(date_trunc('hour', v.previous_ts), v.reading_ts - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM t_valid v JOIN t_turnstiles t USING (control_area, unit, scp) JOIN t_stations s ON s.id = t.station_id
  WHERE v.previous_ts IS NOT NULL AND (v.net_entries IS NOT NULL OR v.net_exits IS NOT NULL)
), shares AS (
  SELECT *, epoch(least(reading_ts, hour_start + INTERVAL 1 HOUR) - greatest(previous_ts, hour_start))
            / epoch(reading_ts - previous_ts) AS share
  FROM parts
)
SELECT station_name, hour_start, sum(net_entries * share) AS entries, sum(net_exits * share) AS exits
FROM shares GROUP BY ALL
