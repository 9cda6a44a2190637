-- Streamed raw sales rows: the good lines of each file's earliest delivery.
SELECT * FROM ingest_sales_extracts
