SELECT msg_partition, msg_offset, broker_ts,
       payload ->> 'order_id' AS order_id,
       payload ->> 'user_id' AS user_id,
       payload ->> 'product_id' AS product_id,
       payload ->> 'product_name' AS product_name,
       payload ->> 'category' AS category,
       if(json_type(payload -> 'quantity') LIKE '%BIGINT', try_cast(payload ->> 'quantity' AS INT), NULL) AS quantity,
       try_cast((payload -> 'unit_price')::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
       try_cast((payload -> 'amount')::VARCHAR AS DECIMAL(10, 2)) AS amount,
       payload ->> 'status' AS status,
       payload ->> 'city' AS city,
       payload ->> 'payment_method' AS payment_method,
       -- The local time, less its offset from UTC.
       try_cast(time_parts.local AS TIMESTAMP)
         - to_minutes(coalesce(60 * try_cast(time_parts.sign || time_parts.hours AS INT)
                               + try_cast(time_parts.sign || time_parts.minutes AS INT), 0)) AS event_ts,
       amount > 5000 AS is_high_value,
       order_id IS NOT NULL AND event_ts IS NOT NULL AND amount > 0
         AND status IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled') AS is_valid,
       abs(epoch_us(event_ts) - epoch_us(broker_ts)) <= 600000000 AS is_on_time
FROM (
  SELECT *, regexp_extract(payload ->> 'event_ts', '\A(\d{4}-\d\d-\d\d(?:[T ][\d:.]+)?)(?:Z|([+-])(\d\d):(\d\d))?\z',
                           ['local', 'sign', 'hours', 'minutes']) AS time_parts
  FROM $message_objects
)
