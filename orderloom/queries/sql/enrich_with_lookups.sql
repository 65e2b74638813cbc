SELECT order_id, user_id, product_id, status, amount, event_ts, city, membership,
       (order_date - signed_up_at::DATE)::INT AS account_age_days,
       product_catalog.product_name AS catalog_name, list_price, sales_region, city_tier
FROM $stage_orders
LEFT JOIN user_profiles USING (user_id)
LEFT JOIN product_catalog USING (product_id)
LEFT JOIN city_lookup USING (city)
