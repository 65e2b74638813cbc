WITH declared AS (
  SELECT ['order_id', 'user_id', 'product_id', 'product_name', 'category', 'quantity', 'unit_price', 'amount',
          'status', 'city', 'payment_method', 'event_ts'] AS names
), findings AS (
  SELECT broker_ts, payload, names,
         unnest(if(payload IS NULL, [NULL], list_distinct(json_keys(payload) || names))) AS field_name
  FROM $message_objects, declared
)
SELECT field_name,
       CASE coalesce(json_type(payload, '/' || field_name), if(payload IS NULL, 'UNREADABLE', 'MISSING'))
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
         WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' WHEN 'MISSING' THEN 'missing'
         WHEN 'UNREADABLE' THEN 'unreadable' ELSE 'number' END AS json_type,
       coalesce(list_contains(names, field_name), false) AS is_declared,
       count(*) AS message_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM findings
GROUP BY ALL
