WITH measured (table_name, column_name, absent, surplus) AS (
    SELECT 'wh_restaurants', unnest(['restaurant_key', 'restaurant_id']),
           count(*) - unnest([count(restaurant_key), count(restaurant_id)]),
           unnest([
               count(restaurant_key) - count(DISTINCT restaurant_key),
               count(restaurant_id) - count(DISTINCT restaurant_id)
           ])
    FROM wh_restaurants
    UNION ALL
    SELECT 'wh_customers', unnest(['customer_key', 'customer_id']),
           count(*) - unnest([count(customer_key), count(customer_id)]),
           unnest([
               count(customer_key) - count(DISTINCT customer_key),
               count(customer_id) - count(DISTINCT customer_id)
           ])
    FROM wh_customers
    UNION ALL
    SELECT 'wh_orders', unnest(['order_key', 'order_id', 'restaurant_key', 'customer_key']),
           count(*) - unnest(
               [count(order_key), count(order_id), count(restaurant_key), count(customer_key)]
           ),
           unnest([count(order_key) - count(DISTINCT order_key)])
    FROM wh_orders
)
SELECT table_name, column_name, 'not_null' AS rule, absent AS row_count FROM measured
UNION ALL
SELECT table_name, column_name, 'unique', surplus FROM measured WHERE surplus IS NOT NULL
