SELECT product_id, revenue, revenue_position, 100 * so_far / total AS cumulative_share_pct,
       CASE WHEN so_far - revenue < 0.8 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
         AS abc_class
FROM (
  SELECT product_id, sum(amount)::DECIMAL(20, 2) AS revenue, row_number() OVER best_first AS revenue_position,
         sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
  FROM $successful_rows
  WHERE product_id IS NOT NULL
  GROUP BY 1
  WINDOW best_first AS (ORDER BY sum(amount) DESC, product_id)
)
