SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY order_count DESC, product_id)::INT AS hour_rank,
       product_id, order_count
FROM (SELECT date_trunc('hour', event_ts) AS hour_start, product_id, count(DISTINCT order_id) AS order_count
      FROM $decoded_messages WHERE is_valid AND status = 'placed' AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY hour_rank <= 5
