WITH facts AS (SELECT *, order_status <> 'Delivered' AS is_lost FROM ({{facts}})),
top AS (
    SELECT restaurant_id, cancellation_rejection_reason AS top_reason, count(*) AS orders
    FROM facts
    WHERE is_lost AND top_reason IS NOT NULL
    GROUP BY restaurant_id, top_reason
    QUALIFY 1 = row_number() OVER (PARTITION BY restaurant_id ORDER BY orders DESC, top_reason)
)
SELECT restaurant_id, count(*) AS total_orders, count(*) FILTER (is_lost) AS undelivered_orders,
       coalesce(sum(total) FILTER (is_lost), 0)::DECIMAL(22, 2) AS undelivered_value,
       coalesce(sum(restaurant_compensation_cancellation) FILTER (is_lost), 0)::DECIMAL(22, 2)
           AS compensation,
       coalesce(sum(restaurant_penalty_rejection) FILTER (is_lost), 0)::DECIMAL(22, 2) AS penalties,
       top_reason, coalesce(orders, 0) AS top_reason_orders
FROM facts LEFT JOIN top USING (restaurant_id)
GROUP BY ALL
HAVING undelivered_orders > 0
