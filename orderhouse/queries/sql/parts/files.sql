-- Every upload with its path, whether it is current, and its records as lists of cells.
SELECT upload_id, load_date, file_name, strlen(csv_text) AS size_bytes,
       'raw/orders/load_date=' || load_date || '/' || file_name AS source_file_name,
       upload_id = max(upload_id) OVER (PARTITION BY load_date, file_name) AS is_current,
       [
           [
               if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*")*)', 1)
           ]
           FOR line IN regexp_extract_all(
               regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:[^"\r\n]|"[^"]*")+'
           )
       ] AS lines
FROM order_files
