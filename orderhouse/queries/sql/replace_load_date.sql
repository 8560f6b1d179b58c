WITH forced AS ({{typed_records}})
SELECT load_date, count(*) AS staged_rows, sum(total)::DECIMAL(22, 2) AS total_sum,
       max(order_placed_at) AS last_order_at
FROM (FROM stg_orders ANTI JOIN forced USING (load_date) UNION ALL BY NAME FROM forced)
GROUP BY ALL
