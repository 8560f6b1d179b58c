SELECT order_id, order_placed_at, order_placed_at::DATE AS order_date,
       hour(order_placed_at)::INT AS order_hour
FROM stg_orders
