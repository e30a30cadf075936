-- The timestamp text of every row beside its lenient parse.
SELECT page, transit_timestamp AS timestamp_text,
       CASE WHEN regexp_full_match(transit_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(transit_timestamp AS TIMESTAMP) END AS transit_timestamp
FROM hourly_raw
