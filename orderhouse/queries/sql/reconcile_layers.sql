WITH layers AS (
    SELECT load_date, order_id, 'raw' AS layer FROM raw_orders
    UNION ALL SELECT load_date, order_id, 'staged' FROM stg_orders
    UNION ALL SELECT load_date, order_id, 'eligible' FROM ({{facts}})
    UNION ALL SELECT load_date, order_id, 'fact' FROM wh_orders
), ids AS (
    SELECT load_date,
           coalesce(list(order_id) FILTER (layer = 'raw'), []) AS raw,
           coalesce(list(order_id) FILTER (layer = 'staged'), []) AS staged,
           coalesce(list(order_id) FILTER (layer = 'eligible'), []) AS eligible,
           coalesce(list(order_id) FILTER (layer = 'fact'), []) AS fact
    FROM layers
    GROUP BY load_date
)
SELECT load_date, len(raw) AS raw_rows, len(staged) AS staged_rows,
       len(eligible) AS eligible_rows, len(fact) AS fact_rows,
       (list_unique(raw || staged) - list_unique(staged))::BIGINT AS raw_not_staged,
       (list_unique(raw || staged) - list_unique(raw))::BIGINT AS staged_not_raw,
       (list_unique(eligible || fact) - list_unique(fact))::BIGINT AS eligible_not_in_facts,
       (list_unique(eligible || fact) - list_unique(eligible))::BIGINT AS facts_not_eligible
FROM ids
