WITH files AS (FROM ({{files}}) WHERE is_current), cells AS ({{file_cells}})
SELECT raw.*, source_file_name, load_date
FROM ({{records}})
WHERE coalesce(reasons, '') NOT LIKE '%missing_header%'
