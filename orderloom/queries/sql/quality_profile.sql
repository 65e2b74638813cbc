WITH counts AS (
  SELECT count(*) AS total, nullif(count(order_id), 0) AS ids, count(DISTINCT order_id) AS distinct_ids,
         count(order_id) + count(user_id) + count(product_id) + count(product_name) + count(category)
           + count(quantity) + count(unit_price) + count(amount) + count(status) + count(city)
           + count(payment_method) + count(event_ts) AS filled,
         (SELECT count(*) FROM $valid_rows) AS valid_rows
  FROM raw_orders
)
SELECT total AS row_count, 12 * total - filled AS null_cells,
       ((20000 * filled + 12 * total) // nullif(24 * total, 0) * 0.01)::DECIMAL(5, 2) AS completeness_pct,
       coalesce(ids, 0) - distinct_ids AS duplicate_orders,
       ((20000 * distinct_ids + ids) // (2 * ids) * 0.01)::DECIMAL(5, 2) AS uniqueness_pct,
       valid_rows,
       ((20000 * valid_rows + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5, 2) AS valid_pct
FROM counts
