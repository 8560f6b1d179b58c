WITH ordered AS (
    SELECT delivery AS delivery_partner, order_hour, count(*) AS n,
           list_sort(list(rider_wait_time_minutes)) AS waits
    FROM ({{facts}})
    WHERE rider_wait_time_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_partner, order_hour, n AS measured_orders,
       waits[(n * 50 + 99) // 100] AS p50_wait, waits[(n * 90 + 99) // 100] AS p90_wait,
       waits[(n * 99 + 99) // 100] AS p99_wait, waits[n] AS max_wait
FROM ordered
