WITH events AS $valid_rows,
placed AS (SELECT order_id, min(event_ts) AS reached FROM events WHERE status = 'placed' GROUP BY 1),
confirmed AS (SELECT order_id, min(event_ts) AS reached FROM events JOIN placed USING (order_id)
              WHERE status = 'confirmed' AND event_ts >= placed.reached GROUP BY 1),
shipped AS (SELECT order_id, min(event_ts) AS reached FROM events JOIN confirmed USING (order_id)
            WHERE status = 'shipped' AND event_ts >= confirmed.reached GROUP BY 1),
delivered AS (SELECT order_id FROM events JOIN shipped USING (order_id)
              WHERE status = 'delivered' AND event_ts >= reached),
cancelled AS (SELECT order_id FROM events JOIN placed USING (order_id)
              WHERE status = 'cancelled' AND event_ts >= reached)
SELECT *, 100 * delivered / placed AS completion_pct
FROM (
  SELECT reached::DATE AS placed_date, count(*) AS placed,
         count(*) FILTER (order_id IN (SELECT order_id FROM confirmed)) AS confirmed,
         count(*) FILTER (order_id IN (SELECT order_id FROM shipped)) AS shipped,
         count(*) FILTER (order_id IN (SELECT order_id FROM delivered)) AS delivered,
         count(*) FILTER (order_id IN (SELECT order_id FROM cancelled)) AS cancelled
  FROM placed
  GROUP BY 1
)
