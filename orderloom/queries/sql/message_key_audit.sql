WITH named AS (
  SELECT msg_partition, msg_key, payload ->> 'order_id' AS order_id FROM $message_objects WHERE order_id IS NOT NULL
), homes AS (
  SELECT order_id, first(msg_partition ORDER BY messages DESC, msg_partition) AS home
  FROM (SELECT order_id, msg_partition, count(*) AS messages FROM named GROUP BY ALL)
  GROUP BY order_id
)
SELECT msg_partition, count(*) AS message_count,
       count(*) FILTER (msg_key IS NULL) AS missing_keys,
       count(*) FILTER (msg_key <> encode(order_id)) AS wrong_keys,
       count(*) FILTER (msg_partition <> home) AS stray_messages
FROM named JOIN homes USING (order_id)
GROUP BY msg_partition
