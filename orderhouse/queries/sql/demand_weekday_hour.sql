WITH cells AS (
    SELECT city, isodow(order_date)::INT AS weekday, order_hour, count(*) AS total_orders,
           sum(total)::DECIMAL(22, 2) AS total_revenue
    FROM ({{facts}})
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, total_orders / sum(total_orders) OVER (PARTITION BY city) AS city_share,
       1 = row_number() OVER (PARTITION BY city ORDER BY total_orders DESC, weekday, order_hour)
           AS is_peak
FROM cells
