SELECT delivery, count(*) AS order_count FROM stg_orders GROUP BY ALL
