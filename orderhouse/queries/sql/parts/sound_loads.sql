-- The typed rows of the raw load dates that have no bad cell.
SELECT * EXCLUDE (bad_cells)
FROM ({{typed_records}})
QUALIFY max(bad_cells) OVER (PARTITION BY load_date) = 0
