-- One reading per device and time: regular first, then lower counters, nulls last.
SELECT control_area, unit, scp, reading_ts, reading_type, entries, exits FROM (
  SELECT *, row_number() OVER (PARTITION BY control_area, unit, scp, reading_ts
    ORDER BY CASE reading_type WHEN 'REGULAR' THEN 1 WHEN 'RECOVR AUD' THEN 2 ELSE 3 END,
             entries ASC NULLS LAST, exits ASC NULLS LAST, reading_type ASC NULLS FIRST) AS rn
  FROM t_ts WHERE reading_ts IS NOT NULL)
WHERE rn = 1
