SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT user_id, (DATE '2024-03-24' - max(purchase_date))::INT AS recency_days, count(*) AS frequency,
             sum(worth)::DECIMAL(20, 2) AS monetary
      FROM $purchases WHERE purchase_date <= '2024-03-24' GROUP BY 1)
