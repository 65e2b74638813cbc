SELECT coalesce(sum(amount) FILTER (order_date = '2024-03-24'), 0)::DECIMAL(20, 2) AS today_revenue,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS all_time_revenue,
       (((sum(amount) * 2000000)::HUGEINT + count(*)) // nullif(2 * count(*), 0) * 0.000001)::DECIMAL(14, 6)
         AS avg_order_value
FROM $successful_rows
