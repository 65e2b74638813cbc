SELECT * EXCLUDE (is_high_value, ingested_at),
       bool_or(is_high_value) AS is_high_value, min(ingested_at) AS ingested_at, count(*) AS copies
FROM raw_orders
GROUP BY ALL
