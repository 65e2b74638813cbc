SELECT order_id, status_clean, amount_usd,
       ['low_value', 'medium_value', 'high_value']
         [1 + coalesce((amount_usd > 1000)::INT + (amount_usd > 10000)::INT, 0)]
         AS order_segment
FROM $stage_by_ingest_date
