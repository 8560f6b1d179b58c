SELECT order_id, restaurant_id, customer_id, order_placed_at, order_date, order_hour, order_status,
       delivery AS delivery_partner, distance AS distance_km, items_in_order, discount_construct,
       bill_subtotal, packaging_charges, COLUMNS('_discount'), total AS total_amount, rating,
       COLUMNS('_minutes'), order_ready_marked, customer_complaint_tag, source_file_name, load_date
FROM ({{facts}})
