-- blocks: typed
SELECT * FROM typed
WHERE transit_timestamp BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'
