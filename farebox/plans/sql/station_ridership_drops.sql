-- blocks: t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles, t_daily
WITH days AS (
  SELECT s.station_name, d.date, d.net_entries FROM t_daily d JOIN t_stations s ON s.id = d.station_id
  WHERE d.net_entries IS NOT NULL AND d.date NOT IN (SELECT holiday_date FROM holidays)
), compared AS (
  SELECT a.station_name, a.date, a.net_entries, median(b.net_entries) AS expected_entries
  FROM days a JOIN days b ON b.station_name = a.station_name AND abs(b.date - a.date) IN (7, 14, 21, 28)
  GROUP BY ALL HAVING count(*) >= 4
)
SELECT *, net_entries / expected_entries - 1 AS change FROM compared WHERE net_entries < 0.5 * expected_entries
