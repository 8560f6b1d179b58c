-- One row per well-formed entry of the item lists in `listing`.
SELECT * EXCLUDE (entry), split_part(entry, ' ', 1)::BIGINT AS quantity,
       entry[instr(entry, ' x ') + 3:] AS item_name
FROM (SELECT *, trim(unnest(string_split(items_in_order, ',')), ' ') AS entry FROM listing)
WHERE regexp_matches(entry, '^[0-9]{1,6} x ')
