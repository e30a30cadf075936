-- blocks: typed, routed, clean_rows, clean_page
SELECT transit_timestamp, transit_mode, station_complex_id, station_complex, borough,
       payment_method, fare_class_category, ridership, transfers, latitude, longitude,
       date, hour, day_of_week
FROM clean_page
