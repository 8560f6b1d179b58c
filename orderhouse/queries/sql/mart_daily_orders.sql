SELECT order_date, count(*) AS total_orders, sum(total)::DECIMAL(22, 2) AS total_revenue,
       avg(total) AS avg_order_value, avg(distance) AS avg_distance_km,
       avg(kpt_duration_minutes) AS avg_kpt_minutes,
       avg(rider_wait_time_minutes) AS avg_rider_wait_minutes,
       count(*) FILTER (order_status = 'Delivered') AS delivered_orders,
       count(order_status) - delivered_orders AS non_delivered_orders
FROM ({{facts}})
GROUP BY order_date
