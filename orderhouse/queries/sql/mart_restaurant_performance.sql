SELECT labels.*, count(*) AS total_orders, sum(total)::DECIMAL(22, 2) AS total_revenue,
       avg(total) AS avg_order_value, avg(rating) AS avg_rating,
       avg(kpt_duration_minutes) AS avg_kpt_minutes,
       avg(rider_wait_time_minutes) AS avg_rider_wait_minutes
FROM ({{facts}}) AS facts JOIN ({{labels}}) AS labels ON labels.restaurant_id = facts.restaurant_id
GROUP BY ALL
