-- Parsed orders, one row per message position.
WITH once AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM order_messages),
parsed AS (SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS ts,
                  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN trim(json_extract_string(value, '$.id')) END AS id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(trim(json_extract_string(value, '$.price')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(value, '$.price')) AS BIGINT) END AS price FROM once)
SELECT * FROM parsed WHERE id IS NOT NULL AND price IS NOT NULL
