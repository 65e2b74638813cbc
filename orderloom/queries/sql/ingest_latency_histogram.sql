SELECT ingest_date,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'negative' WHEN delay < 30 THEN 'under_30s'
            WHEN delay < 60 THEN 'under_1m' WHEN delay < 600 THEN 'under_10m' WHEN delay < 3600 THEN 'under_1h'
            WHEN delay < 86400 THEN 'under_1d' ELSE '1d_or_more' END AS delay_bucket,
       count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS share_pct,
       max(delay) AS max_delay_seconds
FROM (SELECT ingested_at::DATE AS ingest_date, (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS delay
      FROM raw_orders)
GROUP BY 1, 2
