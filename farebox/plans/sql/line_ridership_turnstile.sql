-- blocks: t_ts, t_names, t_dedup, t_deltas, t_valid, t_stations, t_turnstiles, t_daily
WITH totals AS (SELECT station_id, sum(net_entries) AS entries FROM t_daily GROUP BY 1 HAVING sum(net_entries) IS NOT NULL),
chars AS (SELECT DISTINCT t.station_id, unnest(string_split(regexp_replace(upper(r.linename), '[^A-Z0-9]', '', 'g'), '')) AS line
          FROM (SELECT DISTINCT control_area, unit, scp, linename FROM turnstile_raw WHERE linename IS NOT NULL) r
          JOIN t_turnstiles t USING (control_area, unit, scp)),
lines AS (SELECT DISTINCT station_id, line FROM chars WHERE line <> ''),
n AS (SELECT station_id, count(*) AS n_lines FROM lines GROUP BY 1)
SELECT coalesce(l.line, 'UNKNOWN') AS line, CAST(sum(t.entries) AS BIGINT) AS served,
       sum(t.entries / coalesce(n.n_lines, 1)) AS apportioned
FROM totals t LEFT JOIN lines l USING (station_id) LEFT JOIN n USING (station_id)
GROUP BY 1
