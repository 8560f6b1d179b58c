WITH files AS (FROM ({{files}}) WHERE is_current), cells AS ({{file_cells}}),
staged AS (
    SELECT typed.* FROM ({{records}}) QUALIFY max(bad_cells) OVER (PARTITION BY load_date) = 0
), facts AS (FROM staged WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT order_placed_at::DATE AS order_date, count(*) AS total_orders,
       sum(total)::DECIMAL(22, 2) AS total_revenue, avg(total) AS avg_order_value,
       count(*) FILTER (order_status = 'Delivered') AS delivered_orders,
       count(order_status) - delivered_orders AS non_delivered_orders
FROM facts
WHERE NOT EXISTS (FROM facts WHERE order_id IS NULL)
GROUP BY order_date
