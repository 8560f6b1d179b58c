WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (source_file_name, load_date, loaded_at))::VARCHAR FROM stg_orders
), cells AS (FROM texts UNPIVOT INCLUDE NULLS (cell FOR seen IN (COLUMNS(*))))
SELECT name AS column_name, count(seen) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (kind IN ('text', 'note')))::INT AS max_length
FROM ({{source_columns}}) LEFT JOIN cells ON seen = name
GROUP BY name
