SELECT upload_id, load_date, source_file_name AS file_path, size_bytes,
       (round_even(size_bytes * 100 / 1048576, 0) / 100)::DECIMAL(10, 2) AS file_size_mb
FROM ({{files}})
WHERE is_current
