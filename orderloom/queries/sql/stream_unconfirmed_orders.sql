WITH events AS (SELECT * FROM $decoded_messages WHERE is_valid AND is_on_time), placements AS (
  SELECT order_id, event_ts AS placed_at, event_ts + INTERVAL 30 MINUTE AS deadline, max(amount) AS amount
  FROM events WHERE status = 'placed' GROUP BY ALL
)
SELECT * FROM placements
WHERE deadline + INTERVAL 10 MINUTE < (SELECT max(broker_ts) FROM order_messages)
  AND NOT EXISTS (FROM events WHERE events.order_id = placements.order_id AND status <> 'placed'
                                AND event_ts BETWEEN placed_at AND deadline)
