WITH messages AS (
  SELECT (epoch_us(broker_ts) - epoch_us(event_ts)) / 6e7 AS delay, if(status <> 'cancelled', amount, 0) AS earned
  FROM $decoded_messages WHERE is_valid
)
SELECT tolerance_minutes,
       count(*) FILTER (delay > 0) AS late_messages,
       count(*) FILTER (delay < 0) AS early_messages,
       100 * count(delay) / nullif((SELECT count(*) FROM messages), 0) AS dropped_pct,
       coalesce(sum(earned), 0)::DECIMAL(20, 2) AS dropped_revenue
FROM unnest([1, 5, 10, 30, 60, 360, 1440]) AS tolerances(tolerance_minutes)
LEFT JOIN messages ON abs(delay) > tolerance_minutes
GROUP BY tolerance_minutes
