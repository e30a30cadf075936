-- Typed rows of the years 2020-2024, with their year.
SELECT *, CAST(year(transit_timestamp) AS INTEGER) AS year
FROM typed
WHERE year(transit_timestamp) BETWEEN 2020 AND 2024
