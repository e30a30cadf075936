-- blocks: typed, routed, clean_rows, rides, t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles, t_daily
WITH hourly_names AS (
  WITH turnstile_raw AS (SELECT DISTINCT regexp_replace(station_complex, '\([^)]*\)', '', 'g') AS station FROM rides)
  SELECT s.station, coalesce(a.station_name, s.norm) AS station_name
  FROM (
    SELECT station, regexp_replace(regexp_replace(trim(regexp_replace(upper(station), '[^A-Z0-9]+', ' ', 'g')),
                    '\bSTREET\b', 'ST', 'g'), '\b(AVENUE|AVE)\b', 'AV', 'g') AS norm
    FROM (SELECT DISTINCT station FROM turnstile_raw WHERE station IS NOT NULL)
  ) s LEFT JOIN (
    SELECT norm, min(station_name) AS station_name FROM (
      SELECT regexp_replace(regexp_replace(trim(regexp_replace(upper(alias), '[^A-Z0-9]+', ' ', 'g')),
             '\bSTREET\b', 'ST', 'g'), '\b(AVENUE|AVE)\b', 'AV', 'g') AS norm, station_name
      FROM station_aliases) GROUP BY norm
  ) a ON a.norm = s.norm
), hourly AS (
  SELECT n.station_name, r.date, sum(r.ridership) AS riders
  FROM rides r JOIN hourly_names n ON n.station = regexp_replace(r.station_complex, '\([^)]*\)', '', 'g') GROUP BY ALL
), entries AS (
  SELECT s.station_name, d.date, sum(d.net_entries) AS entries FROM t_daily d JOIN t_stations s ON s.id = d.station_id
  WHERE d.net_entries IS NOT NULL GROUP BY ALL
), shared AS (
  SELECT station_name, count(*) AS n, sum(riders) AS riders, sum(entries) AS entries
  FROM hourly JOIN entries USING (station_name, date) GROUP BY ALL
)
SELECT station_name, station_name IN (SELECT station_name FROM hourly) AS in_hourly,
       station_name IN (SELECT station_name FROM entries) AS in_turnstile,
       coalesce(n, 0) AS shared_days, riders, entries, riders / nullif(entries, 0) AS ratio
FROM (SELECT station_name FROM hourly UNION SELECT station_name FROM entries) LEFT JOIN shared USING (station_name)
