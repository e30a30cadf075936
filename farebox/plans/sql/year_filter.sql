-- blocks: typed, routed
SELECT * FROM routed
