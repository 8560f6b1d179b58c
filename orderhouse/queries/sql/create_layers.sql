WITH described AS (
    SELECT 'staging' AS layer, 'stg_orders' AS table_name, column_name, column_type,
           (SELECT count(*) FROM stg_orders) AS table_rows
    FROM (DESCRIBE stg_orders)
    UNION ALL
    SELECT 'warehouse', 'dim_restaurant', column_name, column_type, 0 FROM (DESCRIBE wh_restaurants)
    UNION ALL
    SELECT 'warehouse', 'dim_customer', column_name, column_type, 0 FROM (DESCRIBE wh_customers)
    UNION ALL
    SELECT 'warehouse', 'fact_orders', column_name, column_type, 0 FROM (DESCRIBE wh_orders)
)
SELECT layer, table_name, column_name,
       CASE column_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
           ELSE lower(column_type)
       END AS data_type,
       table_rows
FROM described
