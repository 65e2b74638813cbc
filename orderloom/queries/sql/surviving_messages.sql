-- One message per 30 seconds of sending time and order id.
SELECT * EXCLUDE (msg_partition, msg_offset, is_valid, is_on_time)
FROM $decoded_messages
QUALIFY row_number() OVER (PARTITION BY time_bucket(INTERVAL 30 SECOND, broker_ts), order_id
                           ORDER BY event_ts NULLS LAST, msg_partition, msg_offset) = 1
