SELECT order_hour, count(*) AS total_orders
FROM ({{facts}})
WHERE order_hour IS NOT NULL
GROUP BY ALL
ORDER BY total_orders DESC, order_hour
LIMIT 1
