SELECT order_id, status, amount, min(event_ts) OVER (PARTITION BY order_id) AS first_event_ts,
       event_ts AS last_event_ts, status NOT IN ('delivered', 'cancelled') AS is_open
FROM (SELECT order_id, status, amount, event_ts FROM $valid_rows
      UNION ALL
      SELECT order_id, status, amount, event_ts FROM $decoded_messages WHERE is_valid)
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY event_ts DESC, list_position(['placed', 'confirmed', 'shipped', 'delivered', 'cancelled'], status) DESC,
           amount DESC) = 1
