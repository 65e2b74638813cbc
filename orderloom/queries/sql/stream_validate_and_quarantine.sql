WITH judged AS (
  SELECT broker_ts::DATE AS broker_date,
         CASE WHEN coalesce(order_id, user_id, product_id, product_name, category, status, city, payment_method) IS NULL
                   AND coalesce(quantity, unit_price, amount) IS NULL AND event_ts IS NULL THEN ['decode', 'unreadable']
              WHEN length(rtrim(order_id, ' ')) > 36 OR length(rtrim(user_id, ' ')) > 36
                   OR length(rtrim(product_id, ' ')) > 20 OR length(rtrim(product_name, ' ')) > 100
                   OR length(rtrim(category, ' ')) > 50 OR length(rtrim(status, ' ')) > 20
                   OR length(rtrim(city, ' ')) > 50 OR length(rtrim(payment_method, ' ')) > 30
                   THEN ['store', 'too_long']
              WHEN order_id IS NULL THEN ['staging', 'missing_order_id']
              WHEN event_ts IS NULL THEN ['staging', 'bad_event_ts']
              WHEN coalesce(amount, 0) <= 0 THEN ['staging', 'bad_amount']
              WHEN is_valid THEN ['accepted', 'accepted']
              ELSE ['staging', 'bad_status'] END AS verdict
  FROM $decoded_messages
)
SELECT broker_date, verdict[1] AS stage, verdict[2] AS outcome, count(*) AS message_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY broker_date) AS share_pct
FROM judged
GROUP BY 1, 2, 3
