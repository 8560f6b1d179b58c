SELECT *, order_placed_at::DATE AS order_date, hour(order_placed_at)::INT AS order_hour
FROM stg_orders
WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL
