WITH placed AS (
  SELECT * FROM $stage_orders
  WHERE status = 'placed' AND product_id IS NOT NULL AND order_date BETWEEN '2023-12-04' AND '2024-03-23'
), grid AS (
  SELECT product_id, unnest(generate_series(DATE '2023-12-04', DATE '2024-03-23', INTERVAL 1 DAY))::DATE AS order_date
  FROM (SELECT DISTINCT product_id FROM placed)
)
SELECT * EXCLUDE (so_far),
       list_reduce(so_far, lambda level, orders: 0.1::DOUBLE * orders + 0.9::DOUBLE * level) AS smoothed
FROM (
  SELECT product_id, order_date, count(DISTINCT order_id) AS order_count,
         list(order_count::DOUBLE) OVER (PARTITION BY product_id ORDER BY order_date) AS so_far
  FROM grid LEFT JOIN placed USING (product_id, order_date)
  GROUP BY 1, 2
)
