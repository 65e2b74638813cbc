WITH weekly AS (
  SELECT *, date_trunc('week', purchase_date)::DATE AS monday, min(monday) OVER (PARTITION BY user_id) AS cohort_week
  FROM $purchases
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weekly GROUP BY 1)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_customers, sum(worth)::DECIMAL(20, 2) AS revenue,
       100 * active_customers / cohort_size AS retention_pct
FROM weekly JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
