SELECT order_hour, count(*) AS total_orders, sum(total)::DECIMAL(22, 2) AS total_revenue,
       avg(total) AS avg_order_value, avg(kpt_duration_minutes) AS avg_kpt_minutes,
       avg(rider_wait_time_minutes) AS avg_rider_wait_minutes
FROM ({{facts}})
GROUP BY ALL
