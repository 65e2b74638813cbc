SELECT * EXCLUDE (msg_partition, msg_offset, broker_ts, is_high_value, is_valid, is_on_time)
FROM $decoded_messages
WHERE is_on_time AND order_id IS NOT NULL
QUALIFY coalesce(event_ts - INTERVAL 10 MINUTE
                 > lag(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts, msg_partition, msg_offset), true)
