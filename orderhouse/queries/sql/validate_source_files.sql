SELECT upload_id, len(lines) > 0 AS readable, coalesce(len(lines[1]), 0)::INT AS column_count,
       (
           SELECT count(*) FROM ({{source_columns}})
           WHERE NOT list_contains(coalesce(lines[1], []), header)
       )::INT AS missing_headers,
       len(lines[2:]) AS record_count, least(5, record_count)::INT AS sample_row_count,
       len([line FOR line IN lines IF len(line) < len(lines[1])]) AS short_records,
       len([line FOR line IN lines IF len(line) > len(lines[1])]) AS long_records
FROM ({{files}})
