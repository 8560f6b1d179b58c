WITH renewed AS (
    SELECT order_key, order_id, r.survivor AS restaurant_key, c.survivor AS customer_key,
           total_amount, load_date, count(*) AS copies
    FROM wh_orders
    LEFT JOIN (
        SELECT restaurant_key, max(restaurant_key) OVER (PARTITION BY restaurant_id) AS survivor
        FROM wh_restaurants
    ) AS r USING (restaurant_key)
    LEFT JOIN (
        SELECT customer_key, max(customer_key) OVER (PARTITION BY customer_id) AS survivor
        FROM wh_customers
    ) AS c USING (customer_key)
    GROUP BY ALL
),
judged AS (
    SELECT *, nullif(concat_ws(
        ',',
        if(order_id IS NULL, 'order_id', NULL),
        if(restaurant_key IS NULL, 'restaurant_key', NULL),
        if(customer_key IS NULL, 'customer_key', NULL)
    ), '') AS reasons
    FROM renewed
)
SELECT * EXCLUDE (reasons), if(reasons IS NULL, 'kept', 'quarantined') AS status, reasons
FROM judged
