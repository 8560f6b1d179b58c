WITH RECURSIVE visits AS (
    SELECT restaurant_id,
           lag(restaurant_id)
               OVER (PARTITION BY customer_id ORDER BY order_placed_at, restaurant_id) AS source
    FROM ({{customer_orders}})
    WHERE trim(restaurant_id, ' ') <> ''
    GROUP BY customer_id, order_placed_at, restaurant_id
), switches AS (
    SELECT source, restaurant_id AS target FROM visits WHERE source <> restaurant_id
), nodes AS MATERIALIZED (
    SELECT restaurant_id, count(*) OVER () AS n,
           (SELECT count(*) FROM switches WHERE target = restaurant_id) AS switches_in,
           (SELECT count(*) FROM switches WHERE source = restaurant_id) AS switches_out
    FROM (SELECT DISTINCT restaurant_id FROM visits)
), scores AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT restaurant_id, n, switches_in, switches_out, step + 1,
           0.15 / n
               + 0.85 * (coalesce(received, 0) + sum(if(switches_out = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score / switches_out) AS received
        FROM switches JOIN scores ON restaurant_id = source
        GROUP BY target
    ) ON target = restaurant_id
    WHERE step < 20
)
SELECT restaurant_id, switches_in, switches_out, score FROM scores WHERE step = 20
