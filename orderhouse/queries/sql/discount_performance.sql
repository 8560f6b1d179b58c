WITH offers AS (
    SELECT discount_construct, count(*) AS total_orders, count(DISTINCT customer_id) AS customers,
           sum(coalesce(list_sum([*COLUMNS('_discount')]), 0))::DECIMAL(22, 2) AS total_discount,
           sum(total)::DECIMAL(22, 2) AS total_revenue, avg(bill_subtotal) AS avg_subtotal
    FROM ({{facts}})
    GROUP BY discount_construct
)
SELECT *,
       avg_subtotal / (SELECT nullif(avg_subtotal, 0) FROM offers WHERE discount_construct IS NULL)
           AS basket_ratio
FROM offers
