WITH hours AS (
  SELECT rpad(dayname(moment), 9, ' ') AS day_of_week, hour(moment)::INT AS order_hour
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) one_week (moment)
)
SELECT day_of_week, order_hour, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       100 * revenue / sum(sum(amount)) OVER () AS revenue_share_pct
FROM hours LEFT JOIN $successful_rows USING (day_of_week, order_hour)
GROUP BY 1, 2
