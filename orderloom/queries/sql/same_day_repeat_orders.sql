SELECT *, row_number() OVER that_day AS day_sequence, day_sequence > 1 AS is_same_day_repeat,
       (epoch_us(ordered_at) - lag(epoch_us(ordered_at)) OVER that_day) / 1e6 AS seconds_since_previous
FROM (SELECT user_id, order_id, min(event_ts) AS ordered_at, ordered_at::DATE AS order_date
      FROM $valid_rows WHERE user_id IS NOT NULL GROUP BY 1, 2)
WINDOW that_day AS (PARTITION BY user_id, order_date ORDER BY ordered_at, order_id)
