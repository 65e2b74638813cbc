SELECT *, 100 * order_count / sum(order_count) OVER (PARTITION BY city) AS pct_of_city
FROM (SELECT city, status_clean, count(*) AS order_count FROM $stage_by_ingest_date GROUP BY ALL)
