WITH waits AS (
    SELECT restaurant_id, order_ready_marked, rider_wait_time_minutes AS wait
    FROM ({{facts}})
    WHERE wait IS NOT NULL
), signals AS (
    SELECT restaurant_id, order_ready_marked, count(*) AS measured_orders,
           count(*) FILTER (wait > 10) AS high_rider_wait_orders,
           count(*) / sum(count(*)) OVER (PARTITION BY restaurant_id) AS order_share,
           avg(wait) AS avg_rider_wait_minutes
    FROM waits
    GROUP BY restaurant_id, order_ready_marked
)
SELECT *, measured_orders * (
    SELECT avg_rider_wait_minutes - avg(wait)
    FROM waits
    WHERE waits.restaurant_id = signals.restaurant_id
      AND waits.order_ready_marked IS DISTINCT FROM signals.order_ready_marked
) AS excess_wait_minutes
FROM signals
