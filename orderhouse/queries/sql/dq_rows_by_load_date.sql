SELECT load_date, count(*) AS row_count FROM stg_orders GROUP BY ALL
