-- Orders and revenue per product, each message position once.
WITH once AS (SELECT DISTINCT topic, "partition", "offset", value FROM order_messages),
parsed AS (SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN trim(json_extract_string(value, '$.id')) END AS id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(trim(json_extract_string(value, '$.price')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(value, '$.price')) AS BIGINT) END AS price FROM once)
SELECT id, count(*) AS orders, CAST(sum(price) AS BIGINT) AS revenue
FROM parsed WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY id
