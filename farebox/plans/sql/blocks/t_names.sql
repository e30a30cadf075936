-- Each distinct raw station text with its normalized name, aliases applied.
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
