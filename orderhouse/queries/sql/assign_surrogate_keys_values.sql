SELECT DISTINCT order_id FROM stg_orders WHERE order_id IS NOT NULL
