WITH calendar (load_date) AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
    FROM stg_orders
), lags AS (
    SELECT load_date, loaded_at, load_date - order_placed_at::DATE AS lag_days FROM stg_orders
)
SELECT load_date, count(loaded_at) = 0 AS missed, count(loaded_at) AS row_count,
       count(*) FILTER (lag_days > 1) AS late_rows, count(*) FILTER (lag_days < 0) AS future_rows,
       count(loaded_at) - count(lag_days) AS undated_rows, max(lag_days)::INT AS max_lag_days
FROM calendar LEFT JOIN lags USING (load_date)
GROUP BY load_date
