-- Orders, revenue and revenue of the latest one-second batch per product.
WITH once AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM order_messages),
parsed AS (SELECT epoch_us("timestamp") // 1000000 AS sec, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN trim(json_extract_string(value, '$.id')) END AS id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(trim(json_extract_string(value, '$.price')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(value, '$.price')) AS BIGINT) END AS price FROM once),
valid AS (SELECT * FROM parsed WHERE id IS NOT NULL AND price IS NOT NULL),
latest AS (SELECT id, max(sec) AS sec FROM valid GROUP BY id)
SELECT v.id, count(*) AS orders, CAST(sum(v.price) AS BIGINT) AS revenue,
       CAST(sum(CASE WHEN v.sec = l.sec THEN v.price ELSE 0 END) AS BIGINT) AS latest_revenue
FROM valid v JOIN latest l USING (id) GROUP BY v.id
