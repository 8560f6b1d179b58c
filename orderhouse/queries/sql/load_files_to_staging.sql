WITH files AS (FROM ({{files}}) WHERE is_current), cells AS ({{file_cells}}),
records AS ({{records}}),
dates AS (
    SELECT load_date,
           CASE
               WHEN load_date IN (SELECT load_date FROM records WHERE bad_cells > 0) THEN 'rejected'
               WHEN load_date IN (SELECT load_date FROM files) THEN 'loaded'
               ELSE 'untouched'
           END AS status
    FROM (SELECT load_date FROM files UNION SELECT load_date FROM stg_orders)
), staged AS (
    SELECT load_date, total, order_placed_at, false AS is_new FROM stg_orders
    UNION ALL
    SELECT load_date, typed.total, typed.order_placed_at, true FROM records
)
SELECT load_date, status, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (stays) AS rows_after,
       (sum(total) FILTER (stays))::DECIMAL(22, 2) AS total_sum,
       max(order_placed_at) FILTER (stays) AS last_order_at
FROM (SELECT *, is_new = (status = 'loaded') AS stays FROM dates LEFT JOIN staged USING (load_date))
GROUP BY ALL
