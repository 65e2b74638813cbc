WITH staged AS $stage_orders,
cells AS (
  SELECT ingested_at::DATE AS day,
         unnest(['product_id', 'category', 'status', 'city', 'payment_method']) AS column_name,
         unnest([product_id, category, status, city, payment_method]) AS text, NULL::DECIMAL(18, 2) AS number
  FROM staged
  UNION ALL
  SELECT ingested_at::DATE, unnest(['quantity', 'unit_price', 'amount']), NULL, unnest([quantity, unit_price, amount])
  FROM staged
),
counts AS (
  SELECT ingest_date, column_name, text, number,
         count(*) FILTER (day = ingest_date) AS on_day, count(*) FILTER (day < ingest_date) AS in_baseline
  FROM (SELECT DISTINCT day AS ingest_date FROM cells) JOIN cells ON day BETWEEN ingest_date - 28 AND ingest_date
  WHERE text IS NOT NULL OR number IS NOT NULL
  GROUP BY ALL
),
sums AS (
  SELECT *, sum(on_day) OVER whole AS row_count, sum(in_baseline) OVER whole AS baseline_count,
         sum(on_day) OVER (whole ORDER BY number) AS on_day_so_far,
         sum(in_baseline) OVER (whole ORDER BY number) AS in_baseline_so_far
  FROM counts
  WINDOW whole AS (PARTITION BY ingest_date, column_name)
)
SELECT ingest_date, column_name, row_count::BIGINT AS row_count, baseline_count::BIGINT AS baseline_count,
       if(count(text) > 0, sum(abs(on_day / row_count - in_baseline / baseline_count)) / 2,
          max(abs(on_day_so_far / row_count - in_baseline_so_far / baseline_count))) AS distance
FROM sums
WHERE row_count > 0 AND baseline_count > 0
GROUP BY 1, 2, 3, 4
