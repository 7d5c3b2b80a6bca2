-- Every order message with a whole price, its minute, price and tenfold price.
WITH parsed AS (SELECT epoch_us("timestamp") AS us, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(trim(json_extract_string(value, '$.price')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(value, '$.price')) AS BIGINT) END AS price FROM order_messages)
SELECT make_timestamp(us - us % 60000000) AS batch_start, price, price * 10 AS price_x10
FROM parsed WHERE price IS NOT NULL
