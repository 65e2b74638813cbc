SELECT grouping(order_month, city, category)::INT AS grouping_level, order_month, city, category,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_customers,
       sum(amount)::DECIMAL(20, 2) AS gross_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM $successful_rows)
GROUP BY CUBE (order_month, city, category)
HAVING count(*) > 0
