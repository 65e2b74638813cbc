SELECT product_id, count(*) AS times_ordered, sum(amount_usd)::DECIMAL(20, 2) AS total_revenue,
       (sign(total_revenue) * (((abs(total_revenue) * 2000000)::HUGEINT + count(amount_usd))
                               // nullif(2 * count(amount_usd), 0)) * 0.000001)::DECIMAL(14, 6) AS avg_price,
       rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank
FROM $stage_by_ingest_date
GROUP BY 1
ORDER BY revenue_rank, product_id NULLS LAST
LIMIT 100
