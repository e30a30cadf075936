-- blocks: typed, routed, clean_rows, rides
-- Holiday ridership against ordinary days of the same weekday, month and year.
WITH daily AS (
  SELECT date, sum(ridership) AS riders FROM rides GROUP BY date
), base AS (
  SELECT year(date) AS y, month(date) AS m, dayofweek(date) AS d, avg(riders) AS baseline
  FROM daily WHERE date NOT IN (SELECT holiday_date FROM holidays) GROUP BY 1, 2, 3
)
SELECT h.holiday_date AS date, h.holiday_name, d.riders, b.baseline,
       CASE WHEN b.baseline IS NULL OR b.baseline = 0 THEN NULL ELSE d.riders / b.baseline - 1 END AS change
FROM holidays h JOIN daily d ON d.date = h.holiday_date
LEFT JOIN base b ON b.y = year(h.holiday_date) AND b.m = month(h.holiday_date) AND b.d = dayofweek(h.holiday_date)
