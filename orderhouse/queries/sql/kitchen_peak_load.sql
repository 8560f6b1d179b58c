WITH placed AS (
    SELECT restaurant_id, order_id, order_placed_at AS placed_at,
           placed_at + to_milliseconds((max(kpt_duration_minutes) * 60000)::BIGINT) AS ready_at
    FROM stg_orders
    WHERE trim(restaurant_id, ' ') <> '' AND trim(order_id, ' ') <> '' AND kpt_duration_minutes > 0
    GROUP BY restaurant_id, order_id, order_placed_at
), loads AS (
    SELECT restaurant_id, own.order_id, own.placed_at, count(*) AS in_preparation
    FROM placed AS own JOIN placed AS other USING (restaurant_id)
    WHERE other.placed_at <= own.placed_at AND own.placed_at < other.ready_at
    GROUP BY ALL
)
SELECT restaurant_id, placed_at::DATE AS order_date, count(*) AS placed_orders,
       max(in_preparation) AS peak_load,
       first(placed_at ORDER BY in_preparation DESC, placed_at) AS peak_at,
       avg(in_preparation) AS avg_load
FROM loads
GROUP BY ALL
