SELECT restaurant_key, * EXCLUDE (restaurant_key, loaded_at, created_at)
FROM wh_orders JOIN wh_restaurants USING (restaurant_key)
