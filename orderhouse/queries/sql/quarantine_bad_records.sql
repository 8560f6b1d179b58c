WITH cells AS ({{record_cells}})
SELECT raw.*, source_file_name, load_date, reasons FROM ({{records}}) WHERE bad_cells > 0
