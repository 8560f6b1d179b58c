WITH staged AS (
    SELECT restaurant_id, struct_pack(restaurant_name, subzone, city) AS fresh FROM ({{labels}})
)
SELECT restaurant_key AS old_key, restaurant_id, unnest(coalesce(fresh, held)),
       CASE
           WHEN restaurant_key IS NULL THEN 'inserted'
           WHEN coalesce(fresh, held) IS DISTINCT FROM held THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM (SELECT *, struct_pack(restaurant_name, subzone, city) AS held FROM wh_restaurants)
FULL JOIN staged USING (restaurant_id)
