SELECT order_id, count(*) AS duplicate_count FROM stg_orders GROUP BY ALL HAVING duplicate_count > 1
