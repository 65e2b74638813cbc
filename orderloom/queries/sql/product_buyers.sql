SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
FROM (SELECT DISTINCT user_id, product_id FROM $successful_rows WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
