WITH files AS (FROM ({{files}}) WHERE len(lines) > 0),
mentions AS (
    SELECT upload_id, unnest(lines[1]) AS header, false AS is_required FROM files
    UNION ALL
    SELECT upload_id, header, true FROM files, ({{source_columns}})
)
SELECT upload_id, header, load_date, file_name,
       CASE
           WHEN NOT bool_or(is_required) THEN 'unexpected'
           WHEN count(*) = 1 THEN 'missing'
           WHEN count(*) > 2 THEN 'repeated'
       END AS drift
FROM mentions JOIN files USING (upload_id)
GROUP BY ALL
HAVING drift IS NOT NULL
