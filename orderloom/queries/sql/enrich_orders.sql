SELECT * EXCLUDE (is_high_value, ingested_at), is_high_value, ingested_at,
       ['low', 'mid', 'high', 'premium'][1 + (amount >= 500)::INT + (amount >= 2000)::INT + (amount >= 6000)::INT]
         AS value_bucket,
       coalesce(MAP {'upi': 'digital', 'net banking': 'digital', 'credit card': 'card', 'debit card': 'card',
                     'cod': 'cash_on_delivery'}[payment_method], 'other') AS payment_type,
       status <> 'cancelled' AS is_successful,
       rpad(dayname(event_ts), 9, ' ') AS day_of_week
FROM $stage_orders
