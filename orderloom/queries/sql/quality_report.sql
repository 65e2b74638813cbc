WITH staged AS $stage_orders,
revenue AS $mart_daily_revenue, products AS $mart_top_products, funnel AS $mart_order_funnel,
tests (model, column_name, check_name, failures) AS (
  SELECT 'stg_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM staged
  UNION ALL SELECT 'stg_orders', 'user_id', 'not_null', count(*) - count(user_id) FROM staged
  UNION ALL SELECT 'stg_orders', 'amount', 'not_null', count(*) - count(amount) FROM staged
  UNION ALL SELECT 'stg_orders', 'status', 'not_null', count(*) - count(status) FROM staged
  UNION ALL SELECT 'stg_orders', 'city', 'not_null', count(*) - count(city) FROM staged
  UNION ALL SELECT 'stg_orders', 'order_id', 'unique', count(order_id)
            FROM (SELECT order_id FROM staged GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'stg_orders', 'status', 'accepted_values', count(DISTINCT status)
            FROM staged WHERE status NOT IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled')
  UNION ALL SELECT 'mart_daily_revenue', 'order_date', 'not_null', count(*) - count(order_date) FROM revenue
  UNION ALL SELECT 'mart_daily_revenue', 'city', 'not_null', count(*) - count(city) FROM revenue
  UNION ALL SELECT 'mart_daily_revenue', 'gross_revenue', 'not_null', count(*) - count(gross_revenue) FROM revenue
  UNION ALL SELECT 'mart_top_products', 'product_id', 'not_null', count(*) - count(product_id) FROM products
  UNION ALL SELECT 'mart_top_products', 'revenue_rank', 'not_null', count(*) - count(revenue_rank) FROM products
  UNION ALL SELECT 'mart_top_products', 'product_id', 'unique', count(product_id)
            FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'mart_order_funnel', 'order_date', 'not_null', count(*) - count(order_date) FROM funnel
  UNION ALL SELECT 'mart_order_funnel', 'city', 'not_null', count(*) - count(city) FROM funnel
  UNION ALL SELECT 'mart_order_funnel', 'delivery_rate_pct', 'not_null', count(*) - count(delivery_rate_pct) FROM funnel
)
SELECT *, failures = 0 AS passed FROM tests
