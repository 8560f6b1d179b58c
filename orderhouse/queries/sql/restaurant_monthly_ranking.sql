WITH monthly AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS order_month, labels.city,
           count(*) AS total_orders, sum(coalesce(total, 0))::DECIMAL(22, 2) AS total_revenue
    FROM ({{facts}}) JOIN ({{labels}}) AS labels USING (restaurant_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY city, order_month ORDER BY total_revenue DESC))::INT
               AS city_rank,
           total_orders / sum(total_orders) OVER (PARTITION BY city, order_month) AS order_share
    FROM monthly
)
SELECT ranked.*, earlier.city_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.restaurant_id = ranked.restaurant_id
   AND earlier.order_month + INTERVAL 1 MONTH = ranked.order_month
