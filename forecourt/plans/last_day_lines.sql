-- The bronze lines of the day that is loaded by default.
SELECT * FROM bronze_lines WHERE ingestion_date = DATE '2025-12-31'
