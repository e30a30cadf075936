-- Statistics of ridership text converted to numbers, before any filter.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(ridership, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(ridership) AS DOUBLE) END AS x
  FROM hourly_raw
)
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max
FROM r
