-- Net entries and exits per station and day of the closing reading.
SELECT t.station_id, CAST(v.reading_ts AS DATE) AS date,
       sum(v.net_entries) AS net_entries, sum(v.net_exits) AS net_exits
FROM t_valid v JOIN t_turnstiles t USING (control_area, unit, scp)
WHERE v.previous_ts IS NOT NULL
GROUP BY 1, 2
