-- blocks: typed, routed, clean_rows, rides
WITH places AS (
  SELECT 'system' AS level, 'ALL' AS place, date, ridership FROM rides
  UNION ALL SELECT 'borough', coalesce(borough, 'UNKNOWN'), date, ridership FROM rides
  UNION ALL SELECT 'station', station_complex_id, date, ridership FROM rides
), monthly AS (
  SELECT level, place, CAST(date_trunc('month', date) AS DATE) AS month, sum(ridership) AS riders,
         count(DISTINCT date) AS n_days, sum(ridership) / count(DISTINCT date) AS avg_daily
  FROM places GROUP BY ALL
)
SELECT m.*, CASE WHEN p.avg_daily <> 0 THEN m.avg_daily / p.avg_daily - 1 END AS change
FROM monthly m LEFT JOIN monthly p
  ON p.level = m.level AND p.place = m.place AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
