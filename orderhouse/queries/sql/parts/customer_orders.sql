SELECT *, order_placed_at::DATE AS order_date
FROM stg_orders
WHERE trim(customer_id, ' ') <> '' AND order_placed_at IS NOT NULL
