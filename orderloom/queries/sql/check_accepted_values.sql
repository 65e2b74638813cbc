SELECT status, count(*) AS row_count
FROM raw_orders
WHERE status NOT IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled')
GROUP BY ALL
