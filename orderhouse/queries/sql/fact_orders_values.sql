{{fact_columns}}
