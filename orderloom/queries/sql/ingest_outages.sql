WITH gaps AS (
  SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end,
         (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
  FROM (SELECT DISTINCT ingested_at FROM raw_orders)
  QUALIFY gap_seconds > 600
)
SELECT gaps.*, count(ingested_at) AS delayed_rows, max(ingested_at) AS caught_up_at
FROM gaps LEFT JOIN raw_orders ON event_ts > gap_start AND event_ts < gap_end AND ingested_at >= gap_end
GROUP BY ALL
