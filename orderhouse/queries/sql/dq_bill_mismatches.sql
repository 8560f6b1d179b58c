SELECT order_id, restaurant_id, load_date, total,
       (
           bill_subtotal + coalesce(packaging_charges, 0)
           - coalesce(list_sum([*COLUMNS('_discount')]), 0)
       )::DECIMAL(22, 2) AS expected_total,
       (total - expected_total)::DECIMAL(22, 2) AS difference
FROM stg_orders
WHERE difference <> 0
