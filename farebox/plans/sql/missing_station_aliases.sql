-- Names reachable from each other through shared devices; the most frequent one stands for all.
WITH RECURSIVE seen AS (
  SELECT control_area, unit, scp, name, count(*) AS n FROM (
    SELECT *, regexp_replace(regexp_replace(trim(regexp_replace(upper(station), '[^A-Z0-9]+', ' ', 'g')),
              '\bSTREET\b', 'ST', 'g'), '\b(AVENUE|AVE)\b', 'AV', 'g') AS name
    FROM turnstile_raw WHERE station IS NOT NULL)
  WHERE name != '' GROUP BY ALL
), pairs AS (
  SELECT DISTINCT a.name AS x, b.name AS y FROM seen a JOIN seen b USING (control_area, unit, scp)
), reached AS (
  SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reached r JOIN pairs p ON p.x = r.y
), names AS (
  SELECT name, sum(n) AS n, count(*) AS n_devices FROM seen GROUP BY name
), chosen AS (
  SELECT r.x AS alias, first(r.y ORDER BY n.n DESC, r.y) AS station_name FROM reached r JOIN names n ON n.name = r.y GROUP BY r.x
)
SELECT alias, station_name, n_devices FROM chosen JOIN names ON name = alias WHERE alias != station_name
