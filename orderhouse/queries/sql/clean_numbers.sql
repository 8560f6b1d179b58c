SELECT name AS column_name, raw_value, outcome, value::DECIMAL(12, 2) AS parsed_value, row_count
FROM ({{spellings}})
WHERE kind = 'number'
