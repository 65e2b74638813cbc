SELECT count(*) AS total,
       count(*) FILTER (ingested_at >= '2024-03-24 17:59:00') AS last_1m,
       count(*) FILTER (ingested_at >= '2024-03-24 17:55:00') AS last_5m,
       max(ingested_at) AS latest
FROM raw_orders
