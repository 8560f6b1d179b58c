WITH states AS (
    SELECT restaurant_id, load_date,
           {'restaurant_name': max(restaurant_name), 'subzone': max(subzone), 'city': max(city)}
               AS state
    FROM stg_orders
    WHERE restaurant_id IS NOT NULL
    GROUP BY ALL
), starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY restaurant_id ORDER BY load_date)
)
SELECT restaurant_id, (row_number() OVER runs)::INT AS version, state.*, load_date AS valid_from,
       lead(load_date) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY restaurant_id ORDER BY load_date)
