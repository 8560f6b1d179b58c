SELECT load_date, source_file_name, count(*) AS row_count FROM stg_orders GROUP BY ALL
