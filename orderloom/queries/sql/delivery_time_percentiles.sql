WITH orders AS (
  SELECT first(city ORDER BY event_ts, city NULLS LAST) FILTER (status = 'placed') AS city,
         (epoch_us(min(event_ts) FILTER (status = 'delivered'))
          - epoch_us(min(event_ts) FILTER (status = 'placed'))) / 3.6e9 AS hours
  FROM $stage_orders
  GROUP BY order_id
)
SELECT city, n AS order_count, sorted[(n * 50 + 99) // 100] AS p50_hours, sorted[(n * 90 + 99) // 100] AS p90_hours,
       sorted[(n * 99 + 99) // 100] AS p99_hours, sorted[n] AS max_hours
FROM (SELECT city, count(*) AS n, list(hours ORDER BY hours) AS sorted FROM orders WHERE hours >= 0 GROUP BY 1)
