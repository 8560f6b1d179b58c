SELECT order_key, order_id, order_date, order_hour, restaurant_id, restaurant_name, subzone, city,
       customer_id, order_status, delivery_partner, distance_km, total_amount, rating,
       kpt_duration_minutes, rider_wait_time_minutes
FROM wh_orders JOIN wh_restaurants USING (restaurant_key) JOIN wh_customers USING (customer_key)
