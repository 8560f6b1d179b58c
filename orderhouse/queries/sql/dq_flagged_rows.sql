SELECT order_id, restaurant_id, customer_id, load_date, source_file_name,
       COLUMNS('^(missing|negative|invalid)_')
FROM ({{flagged_rows}})
WHERE list_bool_or([*COLUMNS('^(missing|negative|invalid)_')])
