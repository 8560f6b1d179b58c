-- The rows of `cells` with their typed value, as text, and the rule that they break.
WITH spaced AS (
    SELECT *, trim(regexp_replace(cell, '[\pZ\t\n\v\f\r\x85]+', ' ', 'g'), ' ') AS plain
    FROM cells JOIN ({{source_columns}}) USING (name)
), stripped AS (
    SELECT *, CASE
        WHEN kind = 'number' THEN trim(replace(plain, ',', ''), ' ')
        WHEN kind = 'distance' AND replace(lower(plain), 'km', '') LIKE '<%' THEN '0.5'
        WHEN kind = 'distance' THEN trim(replace(lower(plain), 'km', ''), ' ')
    END AS numeral
    FROM spaced
), parsed AS (
    SELECT *,
           regexp_full_match(numeral, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
           CASE
               WHEN is_number AND abs(try_cast(numeral AS DOUBLE)) < 0.004 THEN 0
               WHEN is_number THEN try_cast(numeral AS DECIMAL(18, 2))
           END AS amount,
           CASE
               WHEN kind = 'time' AND regexp_full_match(
                   plain, '(?i)(0?[1-9]|1[0-2]):\d\d? [ap]m, [a-z]+ \d\d? \d{4}'
               ) AND plain NOT LIKE '%0000'
               THEN try_strptime(plain, '%I:%M %p, %B %d %Y')
           END AS moment
    FROM stripped
)
SELECT record_id, upload_id, source_file_name, load_date, place, name, kind, cell,
       CASE
           WHEN is_unbound THEN 'missing_header'
           WHEN kind IN ('text', 'note') THEN if(length(cell) > max_length, 'too_long', NULL)
           WHEN plain IS NULL OR plain = '' OR moment IS NOT NULL THEN NULL
           WHEN kind = 'time' OR NOT is_number THEN 'unparsable'
           WHEN amount IS NULL OR abs(amount) >= 10 ** (digits - 2) THEN 'overflow'
       END AS rule,
       CASE
           WHEN kind = 'text' THEN cell
           WHEN kind = 'note' THEN nullif(cell, '')
           WHEN rule IS NULL THEN coalesce(moment::VARCHAR, amount::VARCHAR)
       END AS value
FROM parsed
