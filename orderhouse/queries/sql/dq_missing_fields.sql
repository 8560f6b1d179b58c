SELECT sum(missing_order_id::INT)::BIGINT AS null_order_id_count,
       sum(missing_restaurant_id::INT)::BIGINT AS null_restaurant_id_count,
       sum(missing_customer_id::INT)::BIGINT AS null_customer_id_count,
       sum(missing_order_time::INT)::BIGINT AS null_order_placed_at_count
FROM ({{flagged_rows}})
