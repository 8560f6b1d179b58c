WITH accepted AS ({{sound_loads}}), versions AS (
    SELECT *, NOT moves AS stays
    FROM (SELECT *, load_date IN (SELECT load_date FROM accepted) AS moves FROM stg_orders)
    UNION ALL BY NAME
    SELECT *, true AS moves, true AS stays FROM accepted
)
SELECT order_placed_at::DATE AS order_date, count(*) FILTER (stays) AS total_orders,
       (sum(total) FILTER (stays))::DECIMAL(22, 2) AS total_revenue,
       avg(total) FILTER (stays) AS avg_order_value,
       count(*) FILTER (stays AND order_status = 'Delivered') AS delivered_orders,
       bool_or(moves) AS refreshed
FROM versions
WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
HAVING total_orders > 0
