{{landed_files}}
