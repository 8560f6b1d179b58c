WITH states AS (
    SELECT order_id, load_date, max(order_status) AS status, max(total) AS total,
           max(rating) AS rating
    FROM stg_orders
    WHERE trim(order_id, ' ') <> ''
    GROUP BY ALL
), steps AS MATERIALIZED (
    SELECT later.order_id, later.load_date, earlier.load_date AS previous_load_date,
           earlier.status AS old_status, later.status AS new_status,
           earlier.total AS old_total, later.total AS new_total,
           earlier.rating AS old_rating, later.rating AS new_rating
    FROM states AS later
    ASOF JOIN states AS earlier
        ON later.order_id = earlier.order_id AND later.load_date > earlier.load_date
)
FROM steps
WHERE old_status IS DISTINCT FROM new_status OR old_total IS DISTINCT FROM new_total
   OR old_rating IS DISTINCT FROM new_rating
