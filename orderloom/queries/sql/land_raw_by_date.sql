SELECT event_ts::DATE AS event_date, year(ingested_at) * 100 + month(ingested_at) AS batch_id, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count, sum(amount)::DECIMAL(20, 2) AS amount_total
FROM raw_orders
GROUP BY ALL
