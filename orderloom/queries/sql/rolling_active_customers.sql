SELECT activity_date,
       count(DISTINCT user_id) FILTER (order_date = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (order_date > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM (SELECT unnest(generate_series(DATE '2023-12-04', DATE '2024-03-24', INTERVAL 1 DAY))::DATE AS activity_date)
LEFT JOIN $successful_rows ON order_date BETWEEN activity_date - 27 AND activity_date
GROUP BY 1
