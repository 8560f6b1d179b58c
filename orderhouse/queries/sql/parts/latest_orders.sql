SELECT order_id, load_date, restaurant_id, customer_id, order_placed_at, order_status, total,
       rating, count(*) OVER same_order AS staged_rows,
       min(load_date) OVER same_order AS first_load_date
FROM stg_orders
WHERE trim(order_id, ' ') <> ''
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_date DESC, loaded_at DESC, total DESC, order_status DESC, rating DESC,
             order_placed_at DESC, restaurant_id DESC, customer_id DESC
)
