SELECT count(*) AS total_orders, sum(total)::DECIMAL(22, 2) AS total_revenue,
       avg(total) AS avg_order_value
FROM ({{facts}})
