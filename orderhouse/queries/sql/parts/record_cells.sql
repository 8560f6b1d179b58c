-- One row per raw record and source column.
SELECT *, NULL::BIGINT AS upload_id, false AS is_unbound
FROM (SELECT row_number() OVER () AS record_id, * FROM raw_orders)
UNPIVOT INCLUDE NULLS (
    cell FOR name IN (COLUMNS(* EXCLUDE (record_id, source_file_name, load_date)))
)
