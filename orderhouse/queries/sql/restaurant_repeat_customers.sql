WITH visits AS (
    SELECT restaurant_id, customer_id,
           order_date
               - lag(order_date) OVER (PARTITION BY restaurant_id, customer_id ORDER BY order_date)
               AS gap
    FROM ({{customer_orders}})
    WHERE trim(restaurant_id, ' ') <> ''
    GROUP BY restaurant_id, customer_id, order_date
)
SELECT restaurant_id, count(*) AS visits, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_customers,
       median(gap::DOUBLE) AS median_gap_days
FROM visits
GROUP BY restaurant_id
