WITH cells AS ({{record_cells}})
SELECT typed.*, source_file_name, load_date, bad_cells FROM ({{records}})
