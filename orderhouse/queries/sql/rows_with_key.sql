SELECT * EXCLUDE (loaded_at, order_date, order_hour) FROM ({{facts}})
