WITH staged AS $stage_orders
SELECT column_name, missing_value, count(*) AS row_count
FROM (SELECT 'user_id' AS column_name, user_id AS missing_value FROM staged ANTI JOIN user_profiles USING (user_id)
      UNION ALL
      SELECT 'product_id', product_id FROM staged ANTI JOIN product_catalog USING (product_id)
      UNION ALL
      SELECT 'city', city FROM staged ANTI JOIN city_lookup USING (city))
WHERE missing_value IS NOT NULL
GROUP BY ALL
