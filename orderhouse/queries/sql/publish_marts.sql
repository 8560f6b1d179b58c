WITH rebuilt AS ({{facts}}),
current AS (
    SELECT order_date, order_hour, delivery, total, [restaurant_id] AS restaurant
    FROM rebuilt
    WHERE NOT EXISTS (FROM rebuilt WHERE order_id IS NULL)
    UNION ALL
    SELECT order_date, order_hour, delivery_partner, total_amount,
           if(restaurant_id IS NULL, NULL, [restaurant_id, restaurant_name, subzone, city])
    FROM wh_orders LEFT JOIN wh_restaurants USING (restaurant_key)
    WHERE EXISTS (FROM rebuilt WHERE order_id IS NULL)
)
SELECT unnest(
           ['mart_daily_orders', 'mart_hourly_demand', 'mart_restaurant_performance',
            'mart_delivery_sla']
       ) AS mart_name,
       unnest([
           count(DISTINCT [order_date]), count(DISTINCT [order_hour]),
           count(DISTINCT restaurant), count(DISTINCT (order_date, order_hour, delivery))
       ]) AS row_count,
       unnest([count(*), count(*), count(restaurant), count(*)]) AS total_orders,
       unnest([
           sum(total), sum(total), sum(total) FILTER (restaurant IS NOT NULL), NULL
       ])::DECIMAL(22, 2) AS total_revenue
FROM current
