SELECT coalesce(COLUMNS(* EXCLUDE (source_file_name, load_date)), ''), load_date FROM raw_orders
