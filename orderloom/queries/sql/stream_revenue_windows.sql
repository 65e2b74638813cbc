SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, trim(category, ' ') AS category,
       count(*) AS event_count, sum(amount)::DECIMAL(20, 2) AS revenue, sum(quantity)::BIGINT AS units
FROM (SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset, broker_ts) FROM $decoded_messages)
WHERE is_valid AND is_on_time AND status <> 'cancelled'
GROUP BY 1, 2
