SELECT order_key AS old_key, order_id, restaurant_id, customer_id, order_placed_at, total_amount,
       load_date
FROM wh_orders
LEFT JOIN wh_restaurants USING (restaurant_key)
LEFT JOIN wh_customers USING (customer_key)
WHERE load_date NOT IN (SELECT load_date FROM stg_orders)
UNION ALL
SELECT NULL, order_id, restaurant_id, customer_id, order_placed_at, total, load_date
FROM ({{facts}})
