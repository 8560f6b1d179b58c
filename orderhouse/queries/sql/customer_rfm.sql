WITH kept AS (
    FROM ({{customer_orders}})
    WHERE trim(order_id, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, order_id
        ORDER BY load_date DESC, loaded_at DESC, total DESC, order_placed_at DESC
    )
), measured AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(*) AS frequency, sum(coalesce(total, 0))::DECIMAL(22, 2) AS monetary,
           count(*) OVER () AS n
    FROM kept
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INT AS m_score
FROM measured
