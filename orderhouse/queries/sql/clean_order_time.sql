SELECT raw_value, outcome, value::TIMESTAMP AS placed_at, placed_at::DATE AS order_date,
       hour(placed_at)::INT AS order_hour, row_count
FROM ({{spellings}})
WHERE kind = 'time'
