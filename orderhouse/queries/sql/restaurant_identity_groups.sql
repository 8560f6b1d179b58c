WITH RECURSIVE listings AS (
    SELECT DISTINCT restaurant_id,
           [
               translate(
                   coalesce(trim(part, ' '), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               )
               FOR part IN [restaurant_name, subzone, city]
           ] AS label
    FROM stg_orders
    WHERE trim(restaurant_id, ' ') <> ''
), links AS (
    SELECT one.restaurant_id AS one, other.restaurant_id AS other
    FROM listings AS one JOIN listings AS other USING (label)
    WHERE NOT list_contains(label, '')
), reached AS (
    SELECT restaurant_id, restaurant_id AS member FROM listings
    UNION
    SELECT restaurant_id, other FROM reached JOIN links ON one = member
)
SELECT restaurant_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached
GROUP BY restaurant_id
