WITH events AS (
  SELECT DISTINCT order_id, status, event_ts,
         list_position(['placed', 'confirmed', 'shipped', 'delivered', 'cancelled'], status) AS step
  FROM $valid_rows
), changes AS (
  SELECT * FROM events
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY event_ts, step)
)
SELECT order_id, row_number() OVER in_order AS version_no, status, event_ts AS valid_from,
       lead(event_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY order_id ORDER BY event_ts, step)
