SELECT avg(rider_wait_time_minutes) AS avg_rider_wait_minutes,
       (
           round(10000 * count(*) FILTER (rider_wait_time_minutes > 10) / nullif(count(*), 0)) / 100
       )::DECIMAL(10, 2) AS high_rider_wait_rate_pct
FROM ({{facts}})
