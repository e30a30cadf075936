-- One row per normalized station name, numbered in name order.
SELECT CAST(row_number() OVER (ORDER BY station_name) AS BIGINT) AS id, station_name
FROM (SELECT DISTINCT station_name FROM t_names)
