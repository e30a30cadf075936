-- blocks: open_responses, open_failed, open_records, hourly_raw, typed, routed, clean_rows, clean_page
SELECT transit_timestamp, transit_mode, station_complex_id, station_complex, borough, payment_method, fare_class_category,
       CAST(ridership AS BIGINT) AS ridership, CAST(transfers AS BIGINT) AS transfers, latitude, longitude,
       date, hour, day_of_week, year
FROM clean_page
WHERE ridership = floor(ridership) AND (transfers IS NULL OR transfers = floor(transfers))
