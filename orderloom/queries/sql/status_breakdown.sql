SELECT status, row_count, ((2000 * row_count + total) // (2 * total) * 0.1)::DECIMAL(4, 1) AS share_pct
FROM (SELECT status, count(*) AS row_count, sum(count(*)) OVER () AS total FROM raw_orders GROUP BY 1)
ORDER BY row_count DESC, status NULLS LAST
