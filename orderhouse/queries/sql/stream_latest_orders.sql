SELECT * EXCLUDE (staged_rows, first_load_date) FROM ({{latest_orders}})
