{{complete_file_records}}
