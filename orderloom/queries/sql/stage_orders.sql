SELECT * REPLACE (
         trim(product_name, ' ') AS product_name,
         trim(category, ' ') AS category,
         array_to_string(list_transform(regexp_extract_all(trim(city, ' '), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                                        lambda run: upper(run[1]) || lower(run[2:])), '') AS city,
         lower(trim(payment_method, ' ')) AS payment_method),
       event_ts::DATE AS order_date,
       hour(event_ts)::INT AS order_hour
FROM $valid_rows
