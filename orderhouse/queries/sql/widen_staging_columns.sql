SELECT * EXCLUDE (loaded_at) REPLACE (items_in_order::VARCHAR AS items_in_order)
FROM stg_orders_legacy
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM stg_orders
