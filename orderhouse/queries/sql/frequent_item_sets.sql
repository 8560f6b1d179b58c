WITH RECURSIVE listing AS (
    SELECT order_id, items_in_order FROM stg_orders WHERE trim(order_id, ' ') <> ''
), contents AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS n,
           count(*) OVER (PARTITION BY item_name) / n AS portion
    FROM (SELECT DISTINCT order_id, item_name FROM ({{item_entries}}))
), holders AS (
    SELECT order_id, n, [item_name] AS dishes, portion AS by_chance FROM contents
    UNION ALL
    SELECT holders.order_id, holders.n, list_append(dishes, item_name), by_chance * portion
    FROM holders JOIN contents ON contents.order_id = holders.order_id AND item_name > dishes[-1]
    QUALIFY count(*) OVER (PARTITION BY dishes, item_name) >= greatest(5, holders.n / 500)
)
SELECT array_to_string(dishes, ', ') AS item_set, len(dishes)::INT AS set_size, count(*) AS baskets,
       count(*) / any_value(n) / any_value(by_chance) AS lift
FROM holders
WHERE len(dishes) > 1
GROUP BY dishes
