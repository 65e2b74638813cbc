SELECT * FROM (
  SELECT unnest([if(coalesce(quantity, 0) < 1, 'bad_quantity', NULL),
                 if(unit_price IS NULL, 'missing_price', NULL),
                 if(amount <> quantity::HUGEINT * unit_price, 'amount_mismatch', NULL),
                 if(list_price IS NULL, 'unknown_product', NULL),
                 if(unit_price > list_price OR unit_price * 5 < list_price * 4, 'off_list_price', NULL)]) AS problem,
         order_id, event_ts, product_id, quantity, unit_price, amount, list_price
  FROM $valid_rows LEFT JOIN product_catalog USING (product_id)
)
WHERE problem IS NOT NULL
