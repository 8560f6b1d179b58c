SELECT restaurant_name, count(*) AS branch_count FROM ({{labels}}) GROUP BY ALL
