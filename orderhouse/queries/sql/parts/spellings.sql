WITH cells AS ({{record_cells}})
SELECT name, kind, cell AS raw_value, value, count(*) AS row_count,
       coalesce(rule, if(value IS NULL, 'blank', 'ok')) AS outcome
FROM ({{judged_cells}})
GROUP BY name, kind, cell, value, rule
