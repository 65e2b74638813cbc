WITH judged AS (
  SELECT *, first_value(msg_partition) OVER rivals AS kept_partition, first_value(msg_offset) OVER rivals AS kept_offset
  FROM $decoded_messages
  WINDOW rivals AS (PARTITION BY time_bucket(INTERVAL 30 SECOND, broker_ts), order_id
                    ORDER BY event_ts NULLS LAST, msg_partition, msg_offset)
),
-- The kept messages stand in for the raw table, so that the models' own definitions apply to them.
raw_orders AS (
  SELECT *, broker_ts AS ingested_at FROM judged WHERE msg_partition = kept_partition AND msg_offset = kept_offset
),
enriched AS $enrich_orders
SELECT msg_partition, msg_offset, judged.order_id, judged.kept_partition, judged.kept_offset,
       CASE WHEN enriched.order_id IS NOT NULL THEN 'marts'
            WHEN msg_partition = judged.kept_partition AND msg_offset = judged.kept_offset THEN 'raw'
            ELSE 'topic' END AS last_layer,
       order_date, enriched.city, enriched.category, payment_type, value_bucket, enriched.product_id,
       enriched.product_name, (enriched.amount * is_successful::INT)::DECIMAL(10, 2) AS revenue
FROM judged LEFT JOIN enriched USING (msg_partition, msg_offset)
