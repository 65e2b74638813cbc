WITH names AS (
  SELECT unnest(['order_id', 'user_id', 'product_id', 'product_name', 'category', 'status', 'city', 'payment_method'])
    AS column_name
), cells AS (
  SELECT column_name, cell, count(cell) OVER (PARTITION BY column_name, cell) AS alike
  FROM raw_orders UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (order_id, user_id, product_id, product_name, category, status, city, payment_method))
)
SELECT column_name,
       count(alike) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
       count(DISTINCT cell) AS distinct_count,
       min(length(cell))::INT AS min_length,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY alike DESC, cell) AS top_value,
       coalesce(max(alike), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name)
GROUP BY 1
