WITH placed AS (
    SELECT DISTINCT order_id, city, order_placed_at
    FROM stg_orders
    WHERE trim(order_id, ' ') <> '' AND order_placed_at IS NOT NULL
), spread AS (
    SELECT city,
           time_bucket(INTERVAL 15 MINUTE, order_placed_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM placed
)
SELECT city, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_orders
FROM spread
GROUP BY ALL
