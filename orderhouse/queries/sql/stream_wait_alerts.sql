WITH slow AS (
    SELECT restaurant_id, order_id, order_placed_at, rider_wait_time_minutes AS wait,
           order_placed_at - INTERVAL 30 MINUTE
               > lag(order_placed_at) OVER (PARTITION BY restaurant_id ORDER BY order_placed_at)
               AS after_gap
    FROM stg_orders
    WHERE trim(restaurant_id, ' ') <> '' AND trim(order_id, ' ') <> ''
      AND order_placed_at IS NOT NULL AND wait > 10
), numbered AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY restaurant_id ORDER BY order_placed_at)
               AS episode
    FROM slow
)
SELECT restaurant_id, min(order_placed_at) AS first_order_at, max(order_placed_at) AS last_order_at,
       count(DISTINCT order_id) AS slow_orders, max(wait) AS max_wait, slow_orders >= 3 AS alert
FROM numbered
GROUP BY restaurant_id, episode
