SELECT DISTINCT customer_id FROM stg_orders WHERE customer_id IS NOT NULL
