SELECT upload_id, header, name AS column_name,
       (len(lines[1]) + 1 - list_position(list_reverse(lines[1]), header))::INT AS cell_position
FROM ({{files}}), ({{source_columns}})
