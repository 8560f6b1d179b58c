SELECT customer_id, * EXCLUDE (customer_id, loaded_at)
FROM stg_orders
JOIN (SELECT customer_id, min(customer_key) AS customer_key FROM wh_customers GROUP BY ALL)
USING (customer_id)
