-- blocks: typed
SELECT * FROM typed
