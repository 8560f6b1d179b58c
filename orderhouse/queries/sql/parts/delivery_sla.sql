SELECT order_date, order_hour, delivery AS delivery_partner, count(*) AS total_orders,
       avg(distance) AS avg_distance_km, avg(kpt_duration_minutes) AS avg_kpt_minutes,
       avg(rider_wait_time_minutes) AS avg_rider_wait_minutes,
       count(*) FILTER (rider_wait_time_minutes > 10) AS high_rider_wait_orders,
       (round(10000 * high_rider_wait_orders / total_orders) / 100)::DECIMAL(10, 2)
           AS high_rider_wait_rate_pct
FROM ({{facts}})
GROUP BY order_date, order_hour, delivery
