SELECT CASE grouping(city, subzone) WHEN 0 THEN 'subzone' WHEN 1 THEN 'city' ELSE 'all' END
           AS area_level,
       city, subzone, count(*) AS total_orders, sum(total)::DECIMAL(22, 2) AS total_revenue,
       count(DISTINCT restaurant_id) AS restaurants, count(DISTINCT customer_id) AS customers
FROM ({{facts}})
GROUP BY ROLLUP (city, subzone)
HAVING count(*) > 0
