SELECT product_id, other_product_id, shared AS shared_customers,
       row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, other_product_id)::INT AS partner_rank,
       shared / buyers AS confidence,
       confidence / (other_buyers / (SELECT count(DISTINCT user_id) FROM $product_buyers)) AS lift
FROM $shared_buyers
WHERE shared >= 2
QUALIFY partner_rank <= 10
