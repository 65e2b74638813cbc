SELECT * FROM raw_orders
WHERE event_ts >= '2024-02-26 06:00:00' AND event_ts < '2024-03-11 06:00:00'
  AND status IN ('placed', 'cancelled')
  AND city IN (SELECT city FROM city_lookup WHERE city_tier = 1)
