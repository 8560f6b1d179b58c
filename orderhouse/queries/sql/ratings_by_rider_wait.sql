SELECT delivery AS delivery_partner,
       CASE
           WHEN rider_wait_time_minutes > 10 THEN 'high'
           WHEN rider_wait_time_minutes <= 10 THEN 'normal'
           ELSE 'unknown'
       END AS wait_band,
       count(*) AS total_orders, count(*) FILTER (rating BETWEEN 0 AND 5) AS rated_orders,
       avg(rating) FILTER (rating BETWEEN 0 AND 5) AS avg_rating,
       count(*) FILTER (trim(customer_complaint_tag, ' ') <> '') AS complaint_orders,
       (round(10000 * complaint_orders / total_orders) / 100)::DECIMAL(10, 2) AS complaint_rate_pct
FROM ({{facts}})
GROUP BY delivery_partner, wait_band
