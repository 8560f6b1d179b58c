WITH marked AS (
    SELECT order_date, coalesce(total, 0) AS amount,
           coalesce(trim(order_id, ' '), '') = '' OR 1 = row_number() OVER (
               PARTITION BY order_id
               ORDER BY load_date DESC, loaded_at DESC, total DESC, order_placed_at DESC
           ) AS is_kept
    FROM ({{facts}})
)
SELECT order_date, count(*) AS reported_orders, sum(amount)::DECIMAL(22, 2) AS reported_revenue,
       count(*) FILTER (is_kept) AS net_orders,
       sum(if(is_kept, amount, 0))::DECIMAL(22, 2) AS net_revenue,
       sum(if(is_kept, 0, amount))::DECIMAL(22, 2) AS excess_revenue
FROM marked
GROUP BY order_date
