SELECT count(*) AS row_count FROM hourly_raw
