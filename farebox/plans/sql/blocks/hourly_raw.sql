-- Saved hourly rows and the records fetched for open pages.
SELECT transit_timestamp, transit_mode, station_complex_id, station_complex, borough, payment_method, fare_class_category, ridership, transfers, latitude, longitude, page FROM main.hourly_raw
UNION ALL
SELECT json_extract_string(e, '$.transit_timestamp'),
       json_extract_string(e, '$.transit_mode'),
       json_extract_string(e, '$.station_complex_id'),
       json_extract_string(e, '$.station_complex'),
       json_extract_string(e, '$.borough'),
       json_extract_string(e, '$.payment_method'),
       json_extract_string(e, '$.fare_class_category'),
       json_extract_string(e, '$.ridership'),
       json_extract_string(e, '$.transfers'),
       json_extract_string(e, '$.latitude'),
       json_extract_string(e, '$.longitude'), page
FROM open_records
