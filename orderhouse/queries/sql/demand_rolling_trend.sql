WITH daily AS (
    SELECT restaurant_id, order_date, count(*) AS orders, sum(coalesce(total, 0)) AS revenue
    FROM ({{facts}})
    GROUP BY ALL
), lookback AS (
    SELECT restaurant_id, today.order_date, today.order_date - past.order_date AS age,
           past.orders, past.revenue
    FROM daily AS today JOIN daily AS past USING (restaurant_id)
    WHERE age BETWEEN 0 AND 13
)
SELECT restaurant_id, order_date, sum(if(age = 0, orders, 0))::BIGINT AS total_orders,
       sum(if(age < 7, orders, 0))::BIGINT AS orders_7d,
       sum(if(age < 7, revenue, 0))::DECIMAL(22, 2) AS revenue_7d,
       sum(if(age >= 7, orders, 0))::BIGINT AS orders_prior_7d,
       (orders_7d - orders_prior_7d) / nullif(orders_prior_7d, 0) AS growth
FROM lookback
GROUP BY restaurant_id, order_date
