WITH RECURSIVE links AS MATERIALIZED (
  SELECT * FROM $shared_buyers WHERE shared >= 3 AND 100 * shared >= 15 * (buyers + other_buyers - shared)
), reachable (product_id, reached) AS (
  SELECT product_id, product_id FROM $product_buyers
  UNION
  SELECT reachable.product_id, other_product_id FROM reachable JOIN links ON links.product_id = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = reachable.product_id) AS link_count
FROM reachable
GROUP BY 1
