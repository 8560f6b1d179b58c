SELECT * EXCLUDE (loaded_at),
       coalesce(order_status = 'Delivered', false) AS delivered,
       coalesce(order_status <> 'Delivered', false) AS undelivered,
       coalesce(rider_wait_time_minutes > 10, false) AS high_wait
FROM wh_orders
