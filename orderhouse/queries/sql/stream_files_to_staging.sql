WITH files AS ({{files}}), cells AS ({{file_cells}}), uploads AS (
    SELECT upload_id, files.load_date, file_name, coalesce(max(bad_cells), 0) = 0 AS is_sound,
           count(bad_cells) AS records, sum(typed.total) AS total_sum
    FROM files LEFT JOIN ({{records}}) USING (upload_id)
    GROUP BY ALL
)
SELECT load_date, file_name, count(*) AS uploads,
       count(*) FILTER (NOT is_sound) AS refused_uploads,
       max(upload_id) FILTER (is_sound) AS staged_upload_id,
       coalesce(last(records ORDER BY upload_id) FILTER (is_sound), 0) AS staged_rows,
       (last(total_sum ORDER BY upload_id) FILTER (is_sound))::DECIMAL(22, 2) AS total_sum
FROM uploads
GROUP BY load_date, file_name
