SELECT order_id, product_id, city, upper(status) AS status_clean, amount AS amount_usd, ingested_at::DATE AS order_date
FROM raw_orders
WHERE order_id IS NOT NULL
