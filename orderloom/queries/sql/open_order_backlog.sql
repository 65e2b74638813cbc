WITH days AS (
  SELECT unnest(generate_series(DATE '2023-12-04', DATE '2024-03-23', INTERVAL 1 DAY))::DATE AS snapshot_date
), states AS (
  SELECT snapshot_date, status, amount, event_ts
  FROM days JOIN $valid_rows ON event_ts < snapshot_date + 1
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, order_id
    ORDER BY event_ts DESC, list_position(['placed', 'confirmed', 'shipped', 'delivered', 'cancelled'], status) DESC,
             amount DESC) = 1
)
SELECT snapshot_date, status, count(amount) AS open_orders, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS open_amount,
       count(*) FILTER (event_ts < snapshot_date + 1 - INTERVAL 72 HOUR) AS stalled_orders
FROM (SELECT snapshot_date, unnest(['placed', 'confirmed', 'shipped']) AS status FROM days)
LEFT JOIN states USING (snapshot_date, status)
GROUP BY 1, 2
