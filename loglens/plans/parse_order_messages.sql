-- Product id and price of every order message (NULL where unusable).
SELECT "partition", "offset", CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN trim(json_extract_string(value, '$.id')) END AS id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(trim(json_extract_string(value, '$.price')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(value, '$.price')) AS BIGINT) END AS price FROM order_messages
