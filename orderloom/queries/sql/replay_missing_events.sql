SELECT * EXCLUDE (msg_partition, msg_offset, broker_ts, is_valid, is_on_time), TIMESTAMP '2024-04-01' AS ingested_at
FROM $decoded_messages sent
WHERE order_id IS NOT NULL AND event_ts IS NOT NULL
  AND NOT EXISTS (FROM raw_orders stored
                  WHERE stored.order_id = sent.order_id AND stored.event_ts = sent.event_ts
                    AND stored.status IS NOT DISTINCT FROM sent.status)
QUALIFY row_number() OVER (PARTITION BY order_id, status, event_ts ORDER BY broker_ts, msg_partition, msg_offset) = 1
