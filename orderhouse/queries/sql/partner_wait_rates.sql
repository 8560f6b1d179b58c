SELECT delivery_partner, count(*) AS total_orders,
       count(*) FILTER (rider_wait_time_minutes > 10) AS high_rider_wait_orders,
       avg(rider_wait_time_minutes) AS avg_rider_wait_minutes,
       (round(10000 * high_rider_wait_orders / total_orders) / 100)::DECIMAL(10, 2)
           AS high_rider_wait_rate_pct
FROM wh_orders
GROUP BY delivery_partner
