SELECT column_name, order_id, user_id, status, amount, event_ts, ingested_at
FROM (SELECT *, unnest([if(user_id IS NULL, 'user_id', NULL), if(city IS NULL, 'city', NULL)]) AS column_name
      FROM $valid_rows)
WHERE column_name IS NOT NULL
