SELECT *,
       (sum(added_revenue) OVER (PARTITION BY order_date ORDER BY days_late))::DECIMAL(20, 2) AS reported_revenue,
       100 * reported_revenue::DOUBLE / sum(added_revenue) OVER (PARTITION BY order_date) AS settled_pct
FROM (SELECT order_date, greatest(ingested_at::DATE - order_date, 0)::INT AS days_late,
             count(*) AS row_count, sum(amount)::DECIMAL(20, 2) AS added_revenue
      FROM $successful_rows
      GROUP BY ALL)
