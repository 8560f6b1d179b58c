WITH listing AS (
    SELECT row_number() OVER () AS fact, restaurant_id, items_in_order FROM ({{facts}})
)
SELECT restaurant_id, item_name, sum(quantity)::BIGINT AS units,
       count(DISTINCT fact) AS total_orders,
       (rank() OVER (PARTITION BY restaurant_id ORDER BY units DESC))::INT AS item_rank
FROM ({{item_entries}})
GROUP BY restaurant_id, item_name
