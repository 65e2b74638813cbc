SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gap_count, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       coalesce(max(skipped), 0) AS largest_gap, count(*) FILTER (went_back) AS backward_steps
FROM (
  SELECT *, msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
         broker_ts < lag(broker_ts) OVER in_order AS went_back
  FROM order_messages
  WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY ALL
