SELECT load_date, if(max(bad_cells) > 0, 'rejected', 'loaded') AS status, count(*) AS source_rows,
       count(*) FILTER (bad_cells > 0) AS bad_rows, if(bad_rows = 0, source_rows, 0) AS staged_rows,
       if(bad_rows = 0, sum(total), NULL)::DECIMAL(22, 2) AS total_sum
FROM ({{typed_records}})
GROUP BY load_date
