SELECT (row_number() OVER (ORDER BY total_revenue DESC, restaurant_id))::INT AS revenue_rank, *
FROM ({{labels}})
JOIN (
    SELECT restaurant_id, count(*) AS total_orders, sum(total)::DECIMAL(22, 2) AS total_revenue
    FROM ({{facts}})
    GROUP BY ALL
) USING (restaurant_id)
QUALIFY revenue_rank <= 10
