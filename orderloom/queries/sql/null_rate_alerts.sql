SELECT ingested_at::TIMESTAMP::DATE AS ingest_date, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count, 100 * null_count / row_count AS null_pct
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT INCLUDE NULLS (
  cell FOR column_name IN (order_id, user_id, product_id, product_name, category, quantity, unit_price, amount,
                           status, city, payment_method, event_ts))
GROUP BY 1, 2
HAVING null_count * 100 > row_count * 5
