SELECT upload_id, load_date, file_name, source_file_name FROM ({{files}})
