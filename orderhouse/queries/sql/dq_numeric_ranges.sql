SELECT sum(negative_total::INT)::BIGINT AS negative_total_count,
       sum(negative_bill_subtotal::INT)::BIGINT AS negative_bill_subtotal_count,
       sum(negative_distance::INT)::BIGINT AS negative_distance_count,
       sum(invalid_rating::INT)::BIGINT AS invalid_rating_count
FROM ({{flagged_rows}})
