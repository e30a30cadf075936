-- blocks: t_ts, t_names, t_dedup, t_stations, t_turnstiles
SELECT t.id AS turnstile_id, d.reading_ts, d.reading_type, d.entries, d.exits
FROM t_dedup d JOIN t_turnstiles t USING (control_area, unit, scp)
