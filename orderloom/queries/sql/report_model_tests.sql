WITH staged AS $stage_by_ingest_date, segments AS $segment_orders, revenue AS $city_daily_revenue,
shares AS $status_share_by_city, products AS $top_n_products,
accepted (status) AS (VALUES ('PLACED'), ('CONFIRMED'), ('SHIPPED'), ('DELIVERED'), ('CANCELLED')),
tests (model, column_names, check_name, failures) AS (
  SELECT 'stage_by_ingest_date', 'order_id', 'unique', count(order_id)
  FROM (SELECT order_id FROM staged GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'stage_by_ingest_date', 'amount_usd', 'not_null', count(*) - count(amount_usd) FROM staged
  UNION ALL SELECT 'segment_orders', 'order_id', 'unique', count(order_id)
            FROM (SELECT order_id FROM segments GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'segment_orders', 'amount_usd', 'not_null', count(*) - count(amount_usd) FROM segments
  UNION ALL SELECT 'segment_orders', 'status_clean', 'accepted_values', count(DISTINCT status_clean)
            FROM segments WHERE status_clean NOT IN (FROM accepted)
  UNION ALL SELECT 'city_daily_revenue', 'revenue_date,city', 'unique', count(*)
            FROM (SELECT revenue_date, city FROM revenue WHERE revenue_date IS NOT NULL AND city IS NOT NULL
                  GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'city_daily_revenue', 'total_revenue', 'not_null', count(*) - count(total_revenue) FROM revenue
  UNION ALL SELECT 'status_share_by_city', 'city', 'not_null', count(*) - count(city) FROM shares
  UNION ALL SELECT 'status_share_by_city', 'status_clean', 'accepted_values', count(DISTINCT status_clean)
            FROM shares WHERE status_clean NOT IN (FROM accepted)
  UNION ALL SELECT 'top_n_products', 'product_id', 'not_null', count(*) - count(product_id) FROM products
  UNION ALL SELECT 'top_n_products', 'total_revenue', 'not_null', count(*) - count(total_revenue) FROM products
)
SELECT *, failures = 0 AS passed FROM tests
