WITH raw_orders AS $decoded_messages
SELECT order_date, city, count(*) AS event_count, count(DISTINCT order_id) AS total_orders,
       sum(amount)::DECIMAL(20, 2) AS gross_revenue, count(*) FILTER (is_high_value) AS high_value_orders
FROM $stage_orders
WHERE status <> 'cancelled'
GROUP BY ALL
