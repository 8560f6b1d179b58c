SELECT customer_key AS old_key, customer_id, customer_key IS NULL AS inserted
FROM wh_customers
FULL JOIN (SELECT DISTINCT customer_id FROM stg_orders WHERE customer_id IS NOT NULL)
USING (customer_id)
