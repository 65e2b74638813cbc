SELECT count(*) FILTER (ingested_at >= '2024-03-24 17:59:00') AS events_last_minute,
       count(*) AS events_last_hour,
       events_last_minute / 60 AS events_per_second,
       avg(epoch_us(ingested_at) - epoch_us(event_ts)) / 1000 AS avg_latency_ms
FROM raw_orders
WHERE ingested_at >= '2024-03-24 17:00:00'
