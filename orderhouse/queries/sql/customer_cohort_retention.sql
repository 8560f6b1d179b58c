WITH weekly AS (
    SELECT customer_id, date_trunc('week', order_date)::DATE AS monday FROM ({{customer_orders}})
), cohorts AS (
    SELECT customer_id, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weekly
    GROUP BY customer_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM weekly JOIN cohorts USING (customer_id)
GROUP BY cohort_week, monday, cohort_size
