-- The walk is followed for 200 moves, by when what has not ended is negligible.
WITH RECURSIVE methods AS (SELECT order_id, min(payment_method) AS payment_method FROM $stage_orders GROUP BY 1),
moves AS (
  SELECT order_id, status, coalesce(lead(status) OVER in_order, 'stalled') AS target
  FROM $order_status_history
  WINDOW in_order AS (PARTITION BY order_id ORDER BY version_no)
  QUALIFY NOT bool_or(status IN ('delivered', 'cancelled')) OVER in_order
), chances AS MATERIALIZED (
  SELECT payment_method, status, target, count(*) / sum(count(*)) OVER (PARTITION BY payment_method, status) AS chance
  FROM moves JOIN methods USING (order_id)
  GROUP BY 1, 2, 3
), walks AS (
  SELECT *, 1 AS steps FROM chances
  UNION ALL
  SELECT walks.payment_method, walks.status, chances.target, sum(walks.chance * chances.chance), steps + 1
  FROM walks
  JOIN chances ON chances.status = walks.target AND chances.payment_method IS NOT DISTINCT FROM walks.payment_method
  WHERE steps < 200
  GROUP BY ALL
)
SELECT payment_method, status,
       coalesce(sum(chance) FILTER (target = 'delivered'), 0) AS p_delivered,
       coalesce(sum(chance) FILTER (target = 'cancelled'), 0) AS p_cancelled,
       coalesce(sum(chance) FILTER (target = 'stalled'), 0) AS p_stalled
FROM walks
GROUP BY ALL
