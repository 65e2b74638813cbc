WITH all_rows AS (SELECT * FROM raw_orders UNION ALL SELECT * FROM $ingest_order_stream)
SELECT * FROM (WITH raw_orders AS (SELECT * FROM all_rows) SELECT * FROM $mart_daily_revenue)
