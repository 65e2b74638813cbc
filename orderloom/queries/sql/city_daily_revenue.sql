SELECT order_date AS revenue_date, city, count(*) AS order_count, sum(amount_usd)::DECIMAL(20, 2) AS total_revenue,
       (sign(total_revenue) * (((abs(total_revenue) * 2000000)::HUGEINT + count(amount_usd))
                               // nullif(2 * count(amount_usd), 0)) * 0.000001)::DECIMAL(14, 6) AS avg_order_value,
       max(amount_usd) AS max_order, TIMESTAMP '2024-04-01' AS updated_at
FROM $stage_by_ingest_date
GROUP BY 1, 2
