SELECT restaurant_id, * EXCLUDE (restaurant_id, loaded_at)
FROM stg_orders
JOIN (SELECT restaurant_id, min(restaurant_key) AS restaurant_key FROM wh_restaurants GROUP BY ALL)
USING (restaurant_id)
