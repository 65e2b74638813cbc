WITH ingest AS $recent_ingest_counts, revenue AS $mart_daily_revenue,
panels (section, item, figure, share_pct, latest_ts) AS (
  SELECT 'ingest', 'total', total, NULL, NULL FROM ingest
  UNION ALL SELECT 'ingest', 'last_1m', last_1m, NULL, NULL FROM ingest
  UNION ALL SELECT 'ingest', 'last_5m', last_5m, NULL, NULL FROM ingest
  UNION ALL SELECT 'ingest', 'latest', NULL, NULL, latest FROM ingest
  UNION ALL SELECT 'status', *, NULL FROM $status_breakdown
  UNION ALL SELECT 'city', *, NULL FROM $top_cities
  UNION ALL SELECT 'mart', mart, row_count, NULL, NULL FROM $refresh_marts
  UNION ALL SELECT 'revenue', 'total_revenue', sum(gross_revenue), NULL, NULL FROM revenue
  UNION ALL SELECT 'revenue', 'total_orders', sum(total_orders)::BIGINT, NULL, NULL FROM revenue
  UNION ALL SELECT 'revenue', 'unique_customers', sum(unique_customers)::BIGINT, NULL, NULL FROM revenue
)
SELECT * REPLACE (figure::DECIMAL(20, 2) AS figure) FROM panels
