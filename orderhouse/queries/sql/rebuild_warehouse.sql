WITH facts AS ({{facts}})
SELECT labels.*, count(customer_id) AS fact_rows, count(DISTINCT customer_id) AS customers,
       sum(total)::DECIMAL(22, 2) AS revenue, true AS rebuilt
FROM ({{labels}}) AS labels LEFT JOIN facts ON facts.restaurant_id = labels.restaurant_id
WHERE NOT EXISTS (FROM facts WHERE order_id IS NULL)
GROUP BY ALL
UNION ALL
SELECT restaurant_id, restaurant_name, subzone, city, count(order_key),
       count(DISTINCT customer_key), sum(total_amount)::DECIMAL(22, 2), false
FROM wh_restaurants LEFT JOIN wh_orders USING (restaurant_key)
WHERE EXISTS (FROM facts WHERE order_id IS NULL)
GROUP BY restaurant_key, restaurant_id, restaurant_name, subzone, city
