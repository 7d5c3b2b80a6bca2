-- Sale messages whose price lies over three quartile ranges outside the quartiles of their product and day.
WITH once AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM sale_messages),
parsed AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN trim(json_extract_string(value, '$.id')) END AS id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(trim(json_extract_string(value, '$.price')), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(value, '$.price')) AS BIGINT) END AS price FROM once),
ranked AS (
  SELECT *, CAST("timestamp" AS DATE) AS day,
         row_number() OVER (PARTITION BY id, CAST("timestamp" AS DATE) ORDER BY price) AS r,
         count(*) OVER (PARTITION BY id, CAST("timestamp" AS DATE)) AS n
  FROM parsed WHERE id IS NOT NULL AND price IS NOT NULL),
usual AS (
  SELECT id, day, max(price) FILTER (r = (n + 3) // 4) AS q1, max(price) FILTER (r = (3 * n + 3) // 4) AS q3
  FROM ranked GROUP BY id, day)
SELECT topic, "partition", "offset", day, id, price, q1, q3
FROM ranked JOIN usual USING (id, day)
WHERE price < q1 - 3 * (q3 - q1)::HUGEINT OR price > q3 + 3 * (q3 - q1)::HUGEINT
