-- One row per device with the station of its latest reading, numbered in device order.
SELECT CAST(row_number() OVER (ORDER BY control_area, unit, scp) AS BIGINT) AS id,
       control_area, unit, scp, station_id
FROM (
  SELECT r.control_area, r.unit, r.scp, s.id AS station_id,
         row_number() OVER (PARTITION BY r.control_area, r.unit, r.scp
                            ORDER BY r.reading_ts DESC, n.station_name) AS rn
  FROM t_ts r JOIN t_names n ON n.station = r.station JOIN t_stations s ON s.station_name = n.station_name
  WHERE r.reading_ts IS NOT NULL)
WHERE rn = 1
