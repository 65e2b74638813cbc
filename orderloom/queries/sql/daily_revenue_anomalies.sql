WITH sales AS $successful_rows, grid AS (
  SELECT category, unnest(generate_series(DATE '2023-12-04', DATE '2024-03-23', INTERVAL 1 DAY))::DATE AS order_date
  FROM (SELECT DISTINCT category FROM sales)
), days AS (
  SELECT grid.*, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
  FROM grid LEFT JOIN sales ON sales.order_date = grid.order_date AND sales.category IS NOT DISTINCT FROM grid.category
  GROUP BY ALL
)
SELECT *, if(revenue > baseline, 'spike', 'drop') AS direction
FROM (SELECT *, median(revenue::DECIMAL(21, 3)) OVER (PARTITION BY category, dayofweek(order_date) ORDER BY order_date
                                                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline
      FROM days)
WHERE order_date >= '2024-01-01' AND baseline > 0 AND (revenue > 1.5 * baseline OR revenue < 0.5 * baseline)
