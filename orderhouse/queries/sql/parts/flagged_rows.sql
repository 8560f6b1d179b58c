SELECT * EXCLUDE (loaded_at),
       coalesce(trim(order_id, ' '), '') = '' AS missing_order_id,
       coalesce(trim(restaurant_id, ' '), '') = '' AS missing_restaurant_id,
       coalesce(trim(customer_id, ' '), '') = '' AS missing_customer_id,
       order_placed_at IS NULL AS missing_order_time,
       coalesce(total < 0, false) AS negative_total,
       coalesce(bill_subtotal < 0, false) AS negative_bill_subtotal,
       coalesce(distance < 0, false) AS negative_distance,
       coalesce(rating < 0 OR rating > 5, false) AS invalid_rating
FROM stg_orders
