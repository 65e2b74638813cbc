SELECT * FROM raw_orders
WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND amount > 0
  AND status IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled')
