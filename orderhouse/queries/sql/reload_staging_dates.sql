WITH accepted AS ({{sound_loads}})
SELECT * EXCLUDE (loaded_at) FROM stg_orders ANTI JOIN accepted USING (load_date)
UNION ALL
FROM accepted
