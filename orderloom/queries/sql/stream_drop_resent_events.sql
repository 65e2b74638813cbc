-- Where an event's messages differ, the lowest values win, field by field.
SELECT * EXCLUDE (msg_partition, msg_offset, broker_ts, is_high_value, is_valid, is_on_time)
FROM $decoded_messages
WHERE order_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY order_id, status, event_ts
  ORDER BY user_id NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
           quantity NULLS FIRST, unit_price NULLS FIRST, amount NULLS FIRST, city NULLS FIRST,
           payment_method NULLS FIRST) = 1
