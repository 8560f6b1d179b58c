WITH counted AS (
    SELECT city, order_date, count(*) AS orders
    FROM ({{facts}})
    WHERE order_date IS NOT NULL AND trim(city, ' ') <> ''
    GROUP BY ALL
), calendar (today) AS (
    SELECT unnest(generate_series(min(order_date) + 28, max(order_date), INTERVAL 1 DAY))::DATE
    FROM counted
), compared AS (
    SELECT cities.city, today AS order_date,
           coalesce(sum(orders) FILTER (counted.order_date = today), 0)::BIGINT AS total_orders,
           coalesce(sum(orders) FILTER (counted.order_date < today), 0) / 4 AS expected_orders
    FROM (SELECT DISTINCT city FROM counted) AS cities
    JOIN calendar ON true
    LEFT JOIN counted
        ON counted.city = cities.city AND today - counted.order_date IN (0, 7, 14, 21, 28)
    GROUP BY cities.city, today
)
SELECT *, CASE
    WHEN expected_orders < 5 THEN 'normal'
    WHEN total_orders > expected_orders + 3 * sqrt(expected_orders) THEN 'surge'
    WHEN total_orders < expected_orders - 3 * sqrt(expected_orders) THEN 'drop'
    ELSE 'normal'
END AS verdict
FROM compared
