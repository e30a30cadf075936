-- Net counts since the device's previous reading.
SELECT control_area, unit, scp, reading_ts, entries, exits,
       entries - lag(entries) OVER w AS net_entries, exits - lag(exits) OVER w AS net_exits,
       lag(reading_ts) OVER w AS previous_ts
FROM t_dedup
WINDOW w AS (PARTITION BY control_area, unit, scp ORDER BY reading_ts)
