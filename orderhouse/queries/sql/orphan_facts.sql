SELECT order_key, order_id, load_date, 'restaurant' AS dimension, restaurant_key AS missing_key
FROM wh_orders ANTI JOIN wh_restaurants USING (restaurant_key)
UNION ALL
SELECT order_key, order_id, load_date, 'customer', customer_key
FROM wh_orders ANTI JOIN wh_customers USING (customer_key)
