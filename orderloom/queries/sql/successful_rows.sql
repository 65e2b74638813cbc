SELECT * FROM $enrich_orders WHERE is_successful
