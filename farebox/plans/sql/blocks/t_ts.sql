-- Raw readings with the timestamp parsed from MM/DD/YYYY and HH:MM:SS text.
SELECT *,
  CASE WHEN regexp_full_match(reading_date, '\d{2}/\d{2}/\d{4}') AND regexp_full_match(reading_time, '\d{2}:\d{2}:\d{2}')
       THEN TRY_CAST(substr(reading_date, 7, 4) || '-' || substr(reading_date, 1, 2) || '-' || substr(reading_date, 4, 2) || ' ' || reading_time AS TIMESTAMP)
  END AS reading_ts
FROM turnstile_raw
