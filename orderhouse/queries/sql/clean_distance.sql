SELECT raw_value, outcome, value::DECIMAL(10, 2) AS distance_km, row_count
FROM ({{spellings}})
WHERE kind = 'distance'
