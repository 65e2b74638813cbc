WITH labelled AS (
  SELECT order_date, amount,
         CASE WHEN row_number() OVER (PARTITION BY order_id, status, event_ts ORDER BY place) > 1 THEN 'resent'
              WHEN place > 1 THEN 'later step'
              WHEN order_id IN (SELECT order_id FROM $valid_rows WHERE status = 'cancelled') THEN 'cancelled'
              ELSE 'booked' END AS label
  FROM (SELECT *, row_number() OVER (
          PARTITION BY order_id
          ORDER BY event_ts, list_position(['placed', 'confirmed', 'shipped', 'delivered', 'cancelled'], status),
                   amount DESC) AS place
        FROM $successful_rows)
)
SELECT order_date, sum(amount)::DECIMAL(20, 2) AS gross_revenue,
       sum(if(label = 'resent', amount, 0))::DECIMAL(20, 2) AS resent_amount,
       sum(if(label = 'later step', amount, 0))::DECIMAL(20, 2) AS later_steps_amount,
       sum(if(label = 'cancelled', amount, 0))::DECIMAL(20, 2) AS cancelled_amount,
       sum(if(label = 'booked', amount, 0))::DECIMAL(20, 2) AS booked_revenue,
       count(*) FILTER (label = 'booked') AS booked_orders
FROM labelled
GROUP BY order_date
