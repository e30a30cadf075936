-- blocks: typed, routed, clean_rows, rides
-- Ridership per line: in full at every line of a station, and split evenly over its lines.
WITH totals AS (
  SELECT station_complex_id, sum(ridership) AS riders FROM rides GROUP BY 1
), lines AS (
  SELECT DISTINCT station_complex_id, upper(trim(line_code)) AS line FROM station_lines
  WHERE line_code IS NOT NULL AND trim(line_code) <> ''
), n AS (
  SELECT station_complex_id, count(*) AS n_lines FROM lines GROUP BY 1
)
SELECT coalesce(l.line, 'UNKNOWN') AS line, sum(t.riders) AS served,
       sum(t.riders / coalesce(n.n_lines, 1)) AS apportioned
FROM totals t LEFT JOIN lines l USING (station_complex_id) LEFT JOIN n USING (station_complex_id)
GROUP BY 1
