SELECT load_date, source_file_name, count(*) FILTER (bad_cells = 0) AS staged_rows,
       count(*) FILTER (bad_cells > 0) AS quarantined_rows,
       staged_rows - count(*) FILTER (
           bad_cells = 0 AND trim(order_id, ' ') <> '' AND trim(restaurant_id, ' ') <> ''
           AND trim(customer_id, ' ') <> ''
       ) AS missing_id_rows,
       (sum(total) FILTER (bad_cells = 0))::DECIMAL(22, 2) AS total_sum,
       max(order_placed_at) FILTER (bad_cells = 0) AS last_order_at
FROM ({{typed_records}})
GROUP BY load_date, source_file_name
