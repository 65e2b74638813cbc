SELECT own.product_id, other.product_id AS other_product_id, own.buyers, other.buyers AS other_buyers,
       count(*) AS shared
FROM $product_buyers own
JOIN $product_buyers other ON own.user_id = other.user_id AND own.product_id <> other.product_id
GROUP BY ALL
