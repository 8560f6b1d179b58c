-- One row per data record and source column of every upload in `files`.
SELECT upload_id || '/' || line_number AS record_id, upload_id, source_file_name, load_date, name,
       line[len(head) + 1 - list_position(list_reverse(head), header)] AS cell,
       NOT list_contains(head, header) AS is_unbound
FROM (
    SELECT upload_id, source_file_name, load_date, lines[1] AS head, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_number
    FROM files
), ({{source_columns}})
WHERE line_number > 1
