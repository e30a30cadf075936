-- Raw rows as read back from CSV pages: empty text becomes NULL.
SELECT nullif(transit_timestamp, '') AS transit_timestamp, nullif(transit_mode, '') AS transit_mode,
       nullif(station_complex_id, '') AS station_complex_id, nullif(station_complex, '') AS station_complex,
       nullif(borough, '') AS borough, nullif(payment_method, '') AS payment_method,
       nullif(fare_class_category, '') AS fare_class_category, nullif(ridership, '') AS ridership,
       nullif(transfers, '') AS transfers, nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude,
       nullif(georeference, '') AS georeference, page
FROM hourly_raw
