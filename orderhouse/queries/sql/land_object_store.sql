SELECT upload_id, load_date,
       'raw/orders/load_date=' || load_date || '/'
           || if(file_name = '', '%', replace(replace(file_name, '/', '%2F'), ':', '%3A'))
           AS object_name,
       strlen(csv_text) AS size_bytes, sha256(csv_text) AS content_sha256
FROM order_files
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY load_date, file_name)
