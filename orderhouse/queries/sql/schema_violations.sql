WITH cells AS ({{record_cells}})
SELECT load_date, name AS column_name, rule, count(*) AS row_count
FROM ({{judged_cells}})
WHERE rule IS NOT NULL
GROUP BY ALL
