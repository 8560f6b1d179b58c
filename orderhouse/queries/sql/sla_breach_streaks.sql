WITH breaches AS (
    SELECT restaurant_id, order_date, count(*) AS orders,
           count(*) FILTER (rider_wait_time_minutes > 10) AS slow
    FROM ({{facts}})
    WHERE order_date IS NOT NULL
    GROUP BY ALL
    HAVING slow > 0
), starts AS (
    SELECT restaurant_id, order_date AS first_date FROM breaches
    EXCEPT
    SELECT restaurant_id, order_date + 1 FROM breaches
)
SELECT breaches.restaurant_id, first_date, max(order_date) AS last_date,
       count(*)::INT AS streak_days, sum(orders)::BIGINT AS total_orders,
       sum(slow)::BIGINT AS high_rider_wait_orders
FROM breaches
ASOF JOIN starts ON breaches.restaurant_id = starts.restaurant_id AND order_date >= first_date
GROUP BY ALL
HAVING count(*) >= 2
