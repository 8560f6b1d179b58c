SELECT load_date, 'raw/order_records/load_date=' || load_date AS source_file_name, row_count
FROM (SELECT load_date, count(*) AS row_count FROM raw_orders GROUP BY load_date)
