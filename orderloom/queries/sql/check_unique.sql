SELECT if(grouping(status) = 1, 'order', 'order_status') AS key_name, order_id, status, count(*) AS row_count
FROM $valid_rows
GROUP BY GROUPING SETS ((order_id), (order_id, status))
HAVING count(*) > 1
