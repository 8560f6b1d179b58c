-- One row per record in `cells`: its raw cells and typed values as structs, and its bad cells.
WITH raw_row AS (SELECT * EXCLUDE (source_file_name, load_date) FROM raw_orders LIMIT 0),
typed_row AS (SELECT * EXCLUDE (source_file_name, load_date, loaded_at) FROM stg_orders LIMIT 0)
SELECT upload_id, source_file_name, load_date, count(rule)::INT AS bad_cells,
       string_agg(name || ':' || rule, ',' ORDER BY place) AS reasons,
       cast_to_type(json_group_object(name, cell), (SELECT raw_row FROM raw_row)) AS raw,
       cast_to_type(json_group_object(name, value), (SELECT typed_row FROM typed_row)) AS typed
FROM ({{judged_cells}})
GROUP BY record_id, upload_id, source_file_name, load_date
