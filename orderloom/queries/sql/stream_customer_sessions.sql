WITH events AS (
  SELECT *, event_ts - INTERVAL 30 MINUTE > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS after_pause
  FROM (SELECT DISTINCT user_id, order_id, event_ts, amount FROM $decoded_messages
        WHERE is_valid AND is_on_time AND status = 'placed' AND user_id IS NOT NULL)
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(DISTINCT order_id) AS order_count,
       sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS pauses FROM events)
GROUP BY user_id, pauses
