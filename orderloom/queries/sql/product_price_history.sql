WITH days AS (
  SELECT product_id, order_date, unit_price
  FROM $stage_orders
  WHERE status = 'placed' AND product_id IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(DISTINCT order_id) DESC, unit_price) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_date) AS run
  FROM days
)
SELECT product_id, min(order_date) AS first_date, max(order_date) AS last_date, unit_price, count(*) AS days_observed,
       unit_price - lag(unit_price) OVER (PARTITION BY product_id ORDER BY first_date) AS price_change
FROM runs
GROUP BY product_id, unit_price, run
