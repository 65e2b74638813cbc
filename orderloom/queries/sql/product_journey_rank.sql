WITH RECURSIVE steps AS MATERIALIZED (
  SELECT product_id, lead(product_id) OVER (PARTITION BY user_id ORDER BY min(event_ts), order_id, product_id) AS target
  FROM $successful_rows
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_id, order_id, product_id
), links AS MATERIALIZED (
  SELECT product_id AS source, target FROM steps WHERE target <> product_id
), products AS MATERIALIZED (
  SELECT product_id, (SELECT count(*) FROM links WHERE target = product_id) AS in_weight,
         (SELECT count(*) FROM links WHERE source = product_id) AS out_weight, count(*) OVER () AS n
  FROM (SELECT DISTINCT product_id FROM steps)
), scores AS (
  SELECT *, 1 / n AS score, 0 AS iteration FROM products
  UNION ALL
  SELECT product_id, in_weight, out_weight, n,
         0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(score) FILTER (out_weight = 0) OVER (), 0) / n),
         iteration + 1
  FROM scores
  LEFT JOIN (SELECT target, sum(score / out_weight) AS received
             FROM scores JOIN links ON source = product_id GROUP BY 1) ON target = product_id
  WHERE iteration < 20
)
SELECT product_id, in_weight, out_weight, score FROM scores WHERE iteration = 20
