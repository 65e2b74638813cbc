SELECT order_date,
       row_number() OVER (PARTITION BY order_date
                          ORDER BY amount_usd DESC NULLS FIRST, order_id, status_clean NULLS LAST) AS daily_rank,
       order_id, status_clean, amount_usd
FROM $stage_by_ingest_date
