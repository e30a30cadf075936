-- blocks: typed
SELECT page, transit_timestamp, CAST(transit_timestamp AS DATE) AS date,
       CAST(hour(transit_timestamp) AS INTEGER) AS hour, dayname(transit_timestamp) AS day_of_week
FROM typed WHERE transit_timestamp IS NOT NULL
