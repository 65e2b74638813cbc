SELECT 'mart_daily_revenue' AS mart, count(*) AS row_count, coalesce(sum(total_orders), 0)::BIGINT AS order_total,
       coalesce(sum(gross_revenue), 0)::DECIMAL(20, 2) AS revenue_total
FROM $mart_daily_revenue
UNION ALL
SELECT 'mart_order_funnel', count(*), coalesce(sum(total_orders), 0)::BIGINT,
       coalesce(sum(net_revenue), 0)::DECIMAL(20, 2)
FROM $mart_order_funnel
UNION ALL
SELECT 'mart_top_products', count(*), coalesce(sum(total_orders), 0)::BIGINT,
       coalesce(sum(total_revenue), 0)::DECIMAL(20, 2)
FROM $mart_top_products
