SELECT date_trunc('minute', broker_ts) + to_minutes(ahead) AS window_end, count(*) AS last_5m,
       count(*) FILTER (ahead = 1) AS last_1m, count(*) / 300 AS events_per_second,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM order_messages)
GROUP BY 1
