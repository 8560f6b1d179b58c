WITH checked AS ({{flagged_rows}})
SELECT 'rows_by_load_date' AS check_name, load_date::VARCHAR AS item, count(*) AS row_count
FROM checked GROUP BY ALL
UNION ALL SELECT 'duplicate_order', order_id, count(*) FROM checked GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'order_status', order_status, count(*) FROM checked GROUP BY ALL
UNION ALL SELECT 'delivery', delivery, count(*) FROM checked GROUP BY ALL
UNION ALL SELECT 'missing_field', 'order_id', count(*) FROM checked WHERE missing_order_id
UNION ALL SELECT 'missing_field', 'restaurant_id', count(*) FROM checked WHERE missing_restaurant_id
UNION ALL SELECT 'missing_field', 'customer_id', count(*) FROM checked WHERE missing_customer_id
UNION ALL SELECT 'missing_field', 'order_placed_at', count(*) FROM checked WHERE missing_order_time
UNION ALL SELECT 'numeric_range', 'total', count(*) FROM checked WHERE total < 0
UNION ALL SELECT 'numeric_range', 'bill_subtotal', count(*) FROM checked WHERE bill_subtotal < 0
UNION ALL SELECT 'numeric_range', 'distance', count(*) FROM checked WHERE distance < 0
UNION ALL SELECT 'numeric_range', 'rating', count(*) FROM checked WHERE invalid_rating
