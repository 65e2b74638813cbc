WITH loads AS (
  SELECT order_date, city, category,
         max(1 + (ingested_at >= '2024-03-18')::INT + (ingested_at >= '2024-03-22')::INT) AS last_load
  FROM $successful_rows
  GROUP BY ALL
)
SELECT mart.*, last_load
FROM $mart_daily_revenue mart
JOIN loads ON mart.order_date = loads.order_date AND mart.city IS NOT DISTINCT FROM loads.city
          AND mart.category IS NOT DISTINCT FROM loads.category
