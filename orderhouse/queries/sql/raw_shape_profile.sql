SELECT source_file_name AS file_path, coalesce(len(lines[1]), 0)::INT AS column_count,
       least(5, len(lines[2:]))::INT AS sample_row_count
FROM ({{files}})
WHERE is_current
