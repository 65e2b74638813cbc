SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS move_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_pct,
       avg(epoch_us(later.valid_from) - epoch_us(earlier.valid_from)) / 1e6 AS avg_seconds,
       from_status || ' ' || to_status IN ('placed confirmed', 'confirmed shipped', 'shipped delivered',
                                           'placed cancelled', 'confirmed cancelled', 'shipped cancelled') AS is_regular
FROM $order_status_history earlier
JOIN $order_status_history later ON later.order_id = earlier.order_id AND later.version_no = earlier.version_no + 1
GROUP BY 1, 2
