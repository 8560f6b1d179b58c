WITH files AS (FROM ({{files}}) WHERE is_current), cells AS ({{file_cells}})
SELECT load_date, if(max(bad_cells) > 0, 'rejected', 'loaded') AS status,
       count(bad_cells) AS source_rows, count(*) FILTER (bad_cells > 0) AS bad_rows,
       coalesce(
           array_to_string(list_sort(list_distinct(flatten(list(split(reasons, ','))))), ','), ''
       ) AS reasons
FROM (SELECT DISTINCT load_date FROM files) LEFT JOIN ({{records}}) USING (load_date)
GROUP BY load_date
