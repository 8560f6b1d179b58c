SELECT * EXCLUDE (upload_id) FROM ({{landed_files}})
